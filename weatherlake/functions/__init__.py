"""Column expressions used across the warehouse.  All run inside the JVM."""
