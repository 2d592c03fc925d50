"""Column expressions for text, timezone-naive timestamps and exact decimals. All run natively in the JVM."""
