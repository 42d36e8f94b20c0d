"""Reusable DataFrame operators: size-checked joins, top-k, skew reports, sketches and graphs."""
