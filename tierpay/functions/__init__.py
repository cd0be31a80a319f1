"""Column-expression helpers shared by every job (all JVM-side built-ins)."""
