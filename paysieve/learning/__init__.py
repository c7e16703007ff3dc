"""Models trained on stored payments to estimate risk, limits and behavior patterns."""
