"""Sources and sinks: Parquet tables, CSV landing, Bronze ingestion, catalog tables."""
