"""Column expressions for strings, monetary amounts, dates and times. All of them run inside the JVM."""
