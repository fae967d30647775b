"""Sources and sinks: CSV and Parquet files, versioned Parquet tables, JDBC, Markdown folders."""
