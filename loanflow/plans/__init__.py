"""Batch jobs that write their results to storage. Each owns the tables under its output directory."""
