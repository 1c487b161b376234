"""Column expressions used throughout the library (all JVM-side, no Python UDFs)."""
