"""The tables that the jobs read and write. All of them are plain Parquet."""
