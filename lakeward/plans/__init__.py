"""The jobs, one module per domain; each job takes (spark, tables_folder) and returns a DataFrame."""
