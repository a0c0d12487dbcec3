"""Column expressions for timestamps, monetary amounts and nested types."""
