"""Structured Streaming jobs. Each reads a stored table as a file stream,
keeps its running state in Spark's checkpointed state store and merges the
changed groups of every micro-batch into Parquet tables, so a stopped job
restarts where it left off without losing or repeating rows."""
