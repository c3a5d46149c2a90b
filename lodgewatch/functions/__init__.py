"""Column expressions. Each function takes and returns ``Column`` objects and
stays inside Spark's built-in functions, so it runs in the JVM."""
