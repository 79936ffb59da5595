"""Reusable DataFrame operators: envelopes, change data capture, merges, constraints and skew-aware primitives."""
