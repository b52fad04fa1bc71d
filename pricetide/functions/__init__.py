"""Column expressions built from Spark's own functions (JVM-side, no Python workers)."""
