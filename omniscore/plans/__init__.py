"""End-to-end jobs. Each job has a DataFrame-level function and a ``*_job(spark, tables_dir)``
entry point that reads the tables of a folder."""
