"""Jobs over a folder of the project's tables: each takes (spark, tables_dir)."""
