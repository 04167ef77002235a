"""Data quality checks and audits that report what a load would reject, drop or silently overwrite."""
