"""Audits, history tables and data marts, implemented as DataFrame transformations."""
