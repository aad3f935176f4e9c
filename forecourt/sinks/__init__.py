"""Writers for the Parquet lake and the relational warehouse."""
