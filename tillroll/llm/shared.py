"""Helpers that several corpus operators use."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import fresh_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and carriage return.
#: ``bytes.split()`` without arguments cuts at exactly these bytes.
WORD = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other character as it is; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


#: Parquet settings for rows of several MB. By default the writer first looks at the size of what it has buffered after 100 rows, and it
#: keeps the smallest and largest value of every row group until the file ends. Readers take whole row groups.
LARGE_ROWS = {"parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "1", "parquet.block.size": str(16 << 20),
              "parquet.column.statistics.enabled": "false"}


def stored(df: DataFrame, name: str, options: dict[str, str] | None = None) -> DataFrame:
    """``df`` written once below the cluster's shared folder and read back.

    Cuts the lineage at an expensive step: a lost executor costs a file read, not
    the step itself. The files stay in ``spark.checkpoint.dir`` until the folder is cleared,
    because the results that read them are computed later. ``options`` are those of the Parquet writer.
    """
    path = fresh_path(df.sparkSession, "llm", name)
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, row_col: str = "__row") -> DataFrame:
    """``docs`` stored with a distinct number for each row, so that rows can be dropped one by one whatever their ids."""
    return stored(docs.withColumn(row_col, F.monotonically_increasing_id()), "numbered_documents")


def texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a text column; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def pieces(batches: Iterator[pa.RecordBatch], most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts record batches so that each holds about ``most_bytes``, or one row."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * most_bytes / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
