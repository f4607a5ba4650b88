"""End-to-end jobs over a folder of input tables.

Each job takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet``
and returns a DataFrame; jobs with side outputs write them under the
session's output folder (see ``clickwell.session``).
"""
