"""Column expressions for cleaning, validation and key generation. All run natively in the JVM."""
