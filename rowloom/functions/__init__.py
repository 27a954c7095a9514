"""Column expressions. All run natively in the JVM except the HTML decoding and chunking UDFs."""
