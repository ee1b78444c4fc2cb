"""Jobs of the form job(spark, tables_dir), one per report or load, with DuckDB statements of the same results."""
