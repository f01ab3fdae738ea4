"""Data I/O: declared schemas, Parquet tables, the airport CSV file and the shared working directory."""
