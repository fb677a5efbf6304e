"""Column expressions shared by the operators; all are JVM built-ins."""
