"""Sales data sources: delivered files, a relational table, or Parquet."""
