"""Structured Streaming runners: file-source ingestion, per-batch merges and restartable sinks."""
