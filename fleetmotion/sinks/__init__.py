"""Output sinks: Parquet tables, database tables and folders of CSV files."""
