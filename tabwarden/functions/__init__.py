"""Column expressions. All of them run in the JVM, except the flattening of JSON settings."""
