"""Writing a DataFrame to a path or a catalog table in any Spark format.

Warehouse connectors are Spark data sources selected by a format name and
options, so the same call publishes Parquet files, a catalog table or a
connector-backed warehouse table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, target: str, fmt: str = "parquet", mode: str = "append",
                options: Mapping[str, str] | None = None,
                partition_by: Sequence[str] = (), as_table: bool = False) -> None:
    """Write ``df`` to ``target`` (a path, or a table name when ``as_table``)."""
    writer = df.write.format(fmt).mode(mode).options(**dict(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if as_table:
        writer.saveAsTable(target)
    else:
        writer.save(target)
