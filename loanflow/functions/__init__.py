"""Spark SQL expression strings shared by all jobs, designed to be composed in f-strings."""
