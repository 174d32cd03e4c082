"""Jobs: functions that take a Spark session and a data directory, compose operators and return a DataFrame.

Jobs with additional outputs publish those tables under ``output_dir``, or by default under
``spark.checkpoint.dir``; read them with :class:`stormwarden.sources.storage.OutputTables`.
"""
