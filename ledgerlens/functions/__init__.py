"""Column expressions built only from Spark SQL built-ins (stay in codegen)."""
