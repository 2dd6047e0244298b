"""Column expressions for numbers, CSV cells, JSON strings and UTC timestamps. All of them run in the JVM."""
