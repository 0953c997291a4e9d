"""Row positions in file order, computed without gathering a file in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_file_positions(df: DataFrame) -> DataFrame:
    """Add ``file_path`` and ``file_pos``: the 0-based position of each row in
    its file, for any file source read directly (before shuffles).

    Rows keep their file order inside each read split and splits of a file
    follow its byte order; the row count per (file, split) gives each split's
    offset.  The offsets table has one row per split and is broadcast.
    """
    tagged = df.select("*", F.col("_metadata.file_path").alias("file_path"),
                       F.spark_partition_id().alias("_split"),
                       F.monotonically_increasing_id().alias("_pos"))
    splits = tagged.groupBy("file_path", "_split").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    order = Window.partitionBy("file_path").orderBy("_split").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    offsets = splits.select("file_path", "_split", "_first",
                            (F.sum("_rows").over(order) - F.col("_rows")).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), ["file_path", "_split"])
            .withColumn("file_pos", F.col("_offset") + F.col("_pos") - F.col("_first"))
            .drop("_split", "_pos", "_first", "_offset"))


def with_table_order(df: DataFrame) -> DataFrame:
    """Add ``row_order``: 1-based position of each row in the table read in
    file-path order, then file order."""
    positioned = with_file_positions(df)
    per_file = positioned.groupBy("file_path").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("file_path").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = per_file.select("file_path", (F.sum("_n").over(running) - F.col("_n")).alias("_file_offset"))
    return (positioned.join(F.broadcast(offsets), "file_path")
            .withColumn("row_order", F.col("_file_offset") + F.col("file_pos") + 1)
            .drop("_file_offset", "file_path", "file_pos"))
