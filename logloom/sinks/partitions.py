"""Run a user's writer once per partition, with one connection per partition.

For stores without a Spark connector (a key-value server, say): ``open_writer``
is called inside each task and returns an object with ``write(row)`` and
``close()``.  Rows stream through; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Protocol

from pyspark.sql import DataFrame, Row


class RowWriter(Protocol):
    def write(self, row: Row) -> None: ...

    def close(self) -> None: ...


def write_partitions(df: DataFrame, open_writer: Callable[[], RowWriter]) -> None:
    def run(rows: Iterable[Row]) -> None:
        writer = open_writer()
        try:
            for row in rows:
                writer.write(row)
        finally:
            writer.close()

    df.foreachPartition(run)
