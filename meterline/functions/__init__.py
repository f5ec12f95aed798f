"""Column-expression builders; all evaluate inside the JVM."""
