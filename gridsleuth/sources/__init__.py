"""Sources and sinks: raw Parquet tables, UTF-16 delimited text, vector tables."""
