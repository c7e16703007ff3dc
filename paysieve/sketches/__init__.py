"""Data sketches for querying party activity without rescanning the payments."""
