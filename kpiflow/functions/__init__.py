"""Scalar column expressions (wait, speed, percentages, UTC calendar parts)."""
