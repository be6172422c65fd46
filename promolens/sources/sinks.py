"""Sinks: writing result tables and appending to report logs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from promolens.session import work_folder
from promolens.sources.tables import is_missing_path


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write one table.  ``overwrite`` replaces a previous run's output at
    ``path``; Spark commits the files only when every task has finished."""
    df.write.mode(mode).format(fmt).save(path)


def publish(tables: dict[str, DataFrame], folder: str, fmt: str = "parquet") -> dict[str, str]:
    """Write several result tables as ``<folder>/<name>``; returns their paths."""
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{folder.rstrip('/')}/{name}"
        write_table(df, paths[name], fmt)
    return paths


def append_reports(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rows to a stored log; existing files are never rewritten."""
    df.write.mode("append").format(fmt).save(path)


def append_new(df: DataFrame, path: str, key: str) -> None:
    """Append the rows whose ``key`` the table at ``path`` lacks, so that taking
    in the same batch again adds nothing.  A missing table is started."""
    try:
        stored = df.sparkSession.read.parquet(path).select(key)
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
    else:
        # Cut the stored keys to those of the batch first: a small batch is
        # broadcast, and the large table is then read without a shuffle.
        df = df.join(stored.join(df.select(key), key, "left_semi").distinct(), key, "left_anti").select(df.columns)
    append_reports(df, path)


def listed_problems(rows: DataFrame, name: str, named: int = 1000) -> str | None:
    """Text that lists ``rows`` for an error message, None when there are none.

    Up to ``named`` rows are named in the text.  More are written to a table,
    and the text gives their exact number and the table's path as well.
    """
    found = rows.take(named + 1)
    if not found:
        return None
    text = repr([r[0] if len(r) == 1 else tuple(r) for r in found[:named]])
    if len(found) <= named:
        return text
    path = work_folder(rows.sparkSession, name)
    write_table(rows, path)
    return f"{text} and more, {rows.sparkSession.read.parquet(path).count()} in all, listed in {path}"
