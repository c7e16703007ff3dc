"""Skew-resistant query plans and durable storage for intermediate results."""
