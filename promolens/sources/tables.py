"""Declared-schema readers for the stored tables.

Every table is read with its schema from ``promolens.schemas`` so that the
Parquet scan prunes columns and pushes filters down, and so that a file whose
columns changed type fails at read time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from promolens import schemas


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def is_missing_path(err: AnalysisException) -> bool:
    """True when a read failed only because the path does not exist."""
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    return (cond() if cond else "") == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err)


def read_log(spark: SparkSession, paths: str | list[str], schema: T.StructType = schemas.SALES_REPORTS,
             fmt: str = "parquet", missing_ok: bool = False, **options: str) -> DataFrame:
    """Scan a whole report log with a declared schema.

    ``missing_ok`` turns a log that does not exist yet into an empty table of
    the same schema, the state before the first report arrives.  Any other
    read error (permissions, corrupt files) still fails the job.
    """
    if fmt == "csv":
        # Exported sheets carry a header row; checking it against the declared
        # schema refuses a file whose columns were renamed or reordered
        # instead of reading it by position.
        options = {"header": "true", "enforceSchema": "false", "quote": '"', "escape": '"',
                   "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", **options}
    reader = spark.read.schema(schema).format(fmt).options(**options)
    try:
        return reader.load(paths)
    except AnalysisException as err:
        if missing_ok and is_missing_path(err):
            return spark.createDataFrame([], schema)
        raise


def read_table(spark: SparkSession, folder: str, name: str, missing_ok: bool = False) -> DataFrame:
    """Read one of the known tables (``schemas.TABLES``) from ``folder``."""
    return read_log(spark, table_path(folder, name), schemas.TABLES[name], missing_ok=missing_ok)


def dimension(spark: SparkSession, rows: list[tuple] | dict, schema: T.StructType | str) -> DataFrame:
    """A small lookup table from literal rows or a one- or two-level mapping.

    ``{"North": {"shirt": 2}}`` becomes rows ``("North", "shirt", 2)``; a flat
    mapping becomes two-column rows.  Meant for parameters such as a rule set
    given in code, never for data that grows with the logs.
    """
    if isinstance(rows, dict):
        flat: list[tuple] = []
        for k, v in rows.items():
            if isinstance(v, dict):
                flat.extend((k, k2, v2) for k2, v2 in v.items())
            else:
                flat.append((k, v))
        rows = flat
    return spark.createDataFrame(rows, schema)
