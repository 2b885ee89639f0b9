"""Ingestion of delivered files and data quality checks to run before an audit."""
