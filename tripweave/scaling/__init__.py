"""Domain-agnostic join, window and materialization utilities for large or skewed data."""
