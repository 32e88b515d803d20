"""The customer-analytics project's jobs over its datasets; each takes (spark, data_dir)."""
