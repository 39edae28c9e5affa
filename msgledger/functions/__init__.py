"""Column expressions. Each function takes Columns and returns a Column; all run JVM-side."""
