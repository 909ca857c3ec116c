"""I/O for Parquet directories, relational databases and CSV files, plus table publishing."""
