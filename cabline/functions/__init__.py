"""Column builders: native Spark expressions usable on tables and streams."""
