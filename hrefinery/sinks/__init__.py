"""Writers for Parquet datasets, database tables, metrics files and reports."""
