"""Incremental jobs on Structured Streaming.

Sources are folders of Parquet files watched by a file stream; progress and
aggregation state live in a checkpoint folder, so a stopped job resumes where
it left off without losing or recounting rows.
"""
