"""Operators: validation, surrogate keys, dimensions, fact measures and analytical operators."""
