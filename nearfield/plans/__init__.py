"""End-to-end batch jobs, each a function of ``(spark, tables_dir)``."""
