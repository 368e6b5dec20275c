"""Batch jobs. Each takes a SparkSession and a source; all other parameters have defaults."""
