"""Helpers shared by the text operators that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet").select(*columns)


def text_runs(texts: list[str | None], limit: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs ``[start, end)`` of whole texts with about ``limit`` characters each.

    Token lists take many times the memory of their text, so a batch is worked
    off run by run. A text longer than the limit is a run of its own.
    """
    start, size = 0, 0
    for i, text in enumerate(texts):
        length = len(text or "")
        if i > start and size + length > limit:
            yield start, i
            start, size = i, 0
        size += length
    if start < len(texts):
        yield start, len(texts)
