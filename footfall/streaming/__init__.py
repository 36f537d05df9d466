"""Structured Streaming jobs that watch a folder for new Parquet files."""
