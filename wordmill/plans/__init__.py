"""The named jobs. Each is a function of ``(spark, data_dir)`` that reads the tables it
needs from ``data_dir`` and returns the job's result as a DataFrame."""
