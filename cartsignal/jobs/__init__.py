"""Batch job entry points. Input and output paths are supplied by the caller."""
