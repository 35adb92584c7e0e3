"""Column expressions shared by the operators. All are evaluated natively in the JVM."""
