"""Column expressions that run in the JVM, need no shuffle and support batch and streaming."""
