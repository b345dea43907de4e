"""Column-level helpers: every function maps Columns to a Column (JVM-side)."""
