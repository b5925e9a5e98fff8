"""Readers and writers: parquet inputs, landed exports, API responses and
HTTP endpoints, and a path-based table store."""
