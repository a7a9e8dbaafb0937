"""Sources and sinks: Parquet tables, CSV files, landed exports, catalog tables."""
