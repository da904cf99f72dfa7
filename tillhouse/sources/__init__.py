"""Data sources and sinks: source files, date-partitioned tables, the warehouse and databases."""
