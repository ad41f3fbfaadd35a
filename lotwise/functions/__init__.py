"""Column builders: native Spark expressions, never Python UDFs."""
