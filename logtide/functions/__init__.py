"""Column expressions built from Spark built-ins (plus one Arrow decoder)."""
