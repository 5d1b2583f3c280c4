"""Structured Streaming jobs.

Each job takes a source (a Parquet path or any streaming DataFrame), its outputs and a checkpoint
location, and returns the started query. By default it processes all available data and stops; with
``every`` it keeps running at that trigger interval. A restarted job resumes from its checkpoint.
"""
