"""Column expressions for JSON strings, numbers, timestamps and keys. All run natively in the JVM."""
