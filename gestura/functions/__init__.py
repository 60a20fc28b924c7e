"""Column expressions used across operators (all JVM-side built-ins)."""
