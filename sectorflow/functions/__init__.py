"""Column expressions shared by operators (JVM-side, codegen friendly)."""
