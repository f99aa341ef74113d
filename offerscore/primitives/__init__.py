"""Relational primitives that are robust to data skew."""
