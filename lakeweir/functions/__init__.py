"""Column expressions and small row-level helpers with no built-in Spark equivalent."""
