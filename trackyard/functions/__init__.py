"""Column expressions. They run in the JVM, except for a few small Arrow helpers with no built-in Spark equivalent."""
