"""Sketch-based column statistics for columns too large to count exactly.

Both aggregates merge fixed-size partial sketches, so a column of any size
costs one small state per task and no shuffle of its values.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.operators.profile import KEY, positional_fields, split_marks


def approx_distinct_counts_from_rows(rows: DataFrame, columns: DataFrame, lg_nom_entries: int = 12) -> DataFrame:
    """Estimated distinct non-NULL values per header column (theta sketch).

    A theta sketch keeps every 64-bit value hash until it holds
    ``2**lg_nom_entries`` of them, so counts below that are exact; above, the
    relative standard error is about ``1 / sqrt(2**lg_nom_entries)`` (1.6% for
    12).  Fields are sketched by position, before header names are attached.
    """
    # the sketch skips empty strings, which are values here: a fixed prefix
    # keeps every value distinct and non-empty (NULL stays NULL and is skipped)
    tagged = F.concat(F.lit("v"), F.col("value"))
    est = (rows.select("dataset_id", F.posexplode("fields").alias("column_index", "value"))
           .groupBy("dataset_id", "column_index")
           .agg(F.theta_sketch_estimate(F.theta_sketch_agg(tagged, lg_nom_entries)).alias("approx_distinct")))
    return (columns.select(*KEY).join(est, ["dataset_id", "column_index"], "left")
            .select(*KEY, F.coalesce("approx_distinct", F.lit(0)).cast("bigint").alias("approx_distinct")))


def approx_frequent_values_from_rows(rows: DataFrame, columns: DataFrame, report_share: float = 0.0075,
                                     max_items: int = 10_000) -> DataFrame:
    """Heavy hitters per column: values whose estimated share reaches ``report_share``.

    Non-NULL ones come from a frequent-items sketch by field position; with
    ``max_items`` tracked the count error is below about 0.04% of the column.
    The NULL count is exact (NULL fields plus the cells missing from short
    rows), and every share is taken of the dataset's row count.
    """
    # no more than 1 / share values can hold that share; the rest is for estimates that are too high
    k = min(max_items, ceil(1.5 / report_share))
    counted = (positional_fields(rows).groupBy("dataset_id", "column_index")
               .agg(F.expr(f"approx_top_k(value, {k}, {max_items})").alias("top"),
                    F.count(F.lit(1)).alias("seen"), F.count("value").alias("present")))
    fields, marks = split_marks(
        counted, (F.col("seen") >= F.col("present")) & (F.coalesce(F.size("top"), F.lit(0)) >= F.lit(-1)))
    joined = (columns.select(*KEY).join(marks.select("dataset_id", F.col("seen").alias("n_cells")), "dataset_id")
              .join(fields, ["dataset_id", "column_index"], "left"))
    items = joined.select(*KEY, "n_cells", F.explode_outer("top").alias("t")).where(
        F.col("t.item").isNotNull()).select(*KEY, "n_cells", F.col("t.item").alias("value"),
                                            F.col("t.count").cast("bigint").alias("approx_n"))
    nulls = joined.select(*KEY, "n_cells", F.lit(None).cast("string").alias("value"),
                          (F.col("n_cells") - F.coalesce("present", F.lit(0))).cast("bigint").alias("approx_n"))
    return (items.unionByName(nulls)
            .where((F.col("approx_n") > 0) & (F.col("approx_n") >= F.col("n_cells") * report_share))
            .drop("n_cells"))
