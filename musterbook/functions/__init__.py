"""Column expressions for parsing and classifying dirty values. All run in the JVM, without Python UDFs."""
