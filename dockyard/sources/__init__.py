"""Reading feeds: CSV landing files, the landing change feed and parquet
tables."""
