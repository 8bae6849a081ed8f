"""Column expressions. All of them are native Spark SQL and run inside the JVM."""
