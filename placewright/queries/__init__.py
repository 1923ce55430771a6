"""Predefined reports and jobs over a data directory, each a function of ``(spark, data_dir)``.

The directory holds the tables defined in ``placewright.sources.tables``. Queries that publish data
write it to a new directory under ``spark.checkpoint.dir`` and return what they read back. To set
the output path, call the jobs in ``plans`` and ``streaming`` directly or use the CLI.
"""
