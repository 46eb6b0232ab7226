"""Column expressions for parsing and formatting values in marketplace exports. All run natively in the JVM."""
