"""Ready-to-run jobs over a folder of snapshot and sheet tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns one lazy DataFrame.
"""
