"""Table storage: Parquet folders, shared scratch space and the versioned warehouse."""
