"""Column expressions. All of them run in the JVM; there are no Python UDFs."""
