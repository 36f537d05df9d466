"""Column expressions. All are built from Spark functions and run in the JVM, except ``markup``."""
