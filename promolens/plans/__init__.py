"""End-to-end jobs over a folder of stored tables.

Each job takes ``(spark, folder)``, reads the tables it needs from
``<folder>/<table>.parquet`` with their declared schemas, and returns a lazy
DataFrame.  Jobs that publish tables write them under a fresh folder inside
the shared checkpoint folder.  Beside the jobs sit SQL statements, written
for DuckDB over the same tables, that state the same results independently;
the tests compare the two.
"""
