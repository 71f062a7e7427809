"""Column expressions implementing the warehouse's string, date and numeric rules. All run natively in the JVM."""
