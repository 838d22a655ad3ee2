"""Writers for CSV exports, database tables and mutable Parquet tables."""
