"""End-to-end jobs, and one entry point per named query taking (spark, tables_dir)."""
