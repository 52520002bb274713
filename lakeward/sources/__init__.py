"""Reading inputs (tables by name, files, JDBC) and writing results (tables, views, files, records)."""
