"""Readers and writers: Parquet tables, landed CSV/JSON files, forecast payloads, sinks."""
