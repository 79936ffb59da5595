"""Batch jobs that write tables to caller-specified locations."""
