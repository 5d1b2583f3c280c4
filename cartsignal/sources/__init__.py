"""Reading and writing tables, streams and the raw archive."""
