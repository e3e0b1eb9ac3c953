"""Column functions built entirely from native Spark expressions, so data stays in the JVM."""
