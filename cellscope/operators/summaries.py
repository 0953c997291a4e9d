"""Column summaries that are stored and merged as datasets grow.

A summary holds, per dataset and column, counts, moments and two sketches: one of the
distinct values, one of the order of the numbers.  Every part of it can be merged, so
a delivery of rows is summarized on its own and then added to what is stored; rows
that were counted before are never read again.

Each dataset also has one summary at ``ROW_MARK``.  It counts whole rows and lists the
fingerprints of the deliveries that are in the stored figures, so a delivery that
arrives again is recognised by its content and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.functions.cell_types import number_sql, trim_sql
from cellscope.functions.text import is_blank
from cellscope.operators.profile import KEY, ROW_MARK, positional_fields

PLACE = ["dataset_id", "column_index"]
# Distinct values up to 2^12 per column are counted exactly, more with an error of about 1.6%.
DISTINCT_LG_ENTRIES = 12
# Size of the sketch of numbers; ranks are off by less than half a percent.
RANK_ENTRIES = 800


def summarize_rows(rows: DataFrame) -> DataFrame:
    """One summary per dataset and field position of ``rows``, read once and never shuffled whole."""
    # hashes skip NULL elements, so each element is marked as value or NULL
    tagged = F.transform("fields", lambda x: F.coalesce(F.concat(F.lit("v"), x), F.lit("n")))
    marked = positional_fields(rows, F.xxhash64("row_no", tagged).alias("row_hash"))
    number = F.expr(number_sql(trim_sql("value")))
    is_row = F.col("column_index") == ROW_MARK
    cells = marked.select(*PLACE, "value", "row_hash", is_row.alias("is_row"), F.when(~is_row, number).alias("x"))
    return cells.groupBy(*PLACE).agg(
        F.count("*").alias("n"), F.count_if(is_blank(F.col("value"))).alias("n_blank"),
        F.count("x").alias("n_numbers"), F.coalesce(F.avg("x"), F.lit(0.0)).alias("mean"),
        F.coalesce(F.var_pop("x") * F.count("x"), F.lit(0.0)).alias("m2"),
        F.theta_sketch_agg(F.concat(F.lit("v"), "value"), DISTINCT_LG_ENTRIES).alias("values"),
        F.kll_sketch_agg_double("x", F.lit(RANK_ENTRIES)).alias("numbers"),
        F.sum(F.when(F.col("is_row"), F.col("row_hash").cast("decimal(38,0)"))).alias("hashes"),
    ).withColumn("counted", F.when(F.col("column_index") == ROW_MARK, F.array(
        F.concat_ws(":", "n", "hashes"))).otherwise(F.array().cast("array<string>"))).drop("hashes")


def not_yet_counted(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The summaries ``new`` without datasets whose rows are in ``stored`` already."""
    def deliveries(summaries: DataFrame) -> DataFrame:
        return summaries.where(F.col("column_index") == ROW_MARK).select("dataset_id", F.explode("counted").alias("delivery"))

    known = deliveries(new).join(deliveries(stored), ["dataset_id", "delivery"], "left_semi").select("dataset_id")
    return new.join(known, "dataset_id", "left_anti")


def merge_summaries(left: DataFrame, right: DataFrame) -> DataFrame:
    """Summaries of the rows of both sides together; each side has one per dataset and column."""
    a, b = left.alias("a"), right.alias("b")
    both = a.join(b, (F.col("a.dataset_id") == F.col("b.dataset_id")) & (F.col("a.column_index") == F.col("b.column_index")),
                  "full")

    def either(name: str, merged: Column) -> Column:
        one, other = F.col(f"a.{name}"), F.col(f"b.{name}")
        return F.when(F.col("a.n").isNull(), other).when(F.col("b.n").isNull(), one).otherwise(merged).alias(name)

    def total(name: str) -> Column:
        return F.col(f"a.{name}") + F.col(f"b.{name}")

    share = F.col("b.n_numbers") / F.greatest(total("n_numbers"), F.lit(1))
    apart = F.col("b.mean") - F.col("a.mean")
    return both.select(
        *[F.coalesce(f"a.{c}", f"b.{c}").alias(c) for c in PLACE],
        *[either(c, total(c)) for c in ("n", "n_blank", "n_numbers")],
        either("mean", F.when(F.col("a.n_numbers") == 0, F.col("b.mean")).otherwise(F.col("a.mean") + apart * share)),
        either("m2", total("m2") + F.when(F.least("a.n_numbers", "b.n_numbers") > 0,
                                          apart * apart * F.col("a.n_numbers") * share).otherwise(0.0)),
        either("values", F.theta_union("a.values", "b.values", DISTINCT_LG_ENTRIES)),
        either("numbers", F.kll_sketch_merge_double("a.numbers", "b.numbers")),
        either("counted", F.concat("a.counted", "b.counted")))


def summarized_profiles(summaries: DataFrame, columns: DataFrame) -> DataFrame:
    """Completeness, moments, and estimated distinct count and median of every header column."""
    fields = summaries.where(F.col("column_index") > ROW_MARK)
    rows = summaries.where(F.col("column_index") == ROW_MARK).select("dataset_id", F.col("n").alias("rows"))
    found = columns.select(*KEY).join(rows, "dataset_id", "left").join(fields, PLACE, "left")
    n_rows, count = F.coalesce("rows", F.lit(0)).cast("bigint"), F.coalesce("n_numbers", F.lit(0)).cast("bigint")
    filled = F.coalesce(F.col("n") - F.col("n_blank"), F.lit(0))
    return found.select(
        *KEY, n_rows.alias("n_rows"), (n_rows - filled).cast("bigint").alias("n_empty"), count.alias("n_numbers"),
        F.when(count > 0, F.col("mean")).alias("mean"),
        F.when(count > 1, F.sqrt(F.col("m2") / (count - 1))).when(count == 1, 0.0).alias("stddev"),
        F.coalesce(F.theta_sketch_estimate("values"), F.lit(0)).cast("bigint").alias("approx_distinct"),
        F.when(count > 0, F.kll_sketch_get_quantile_double("numbers", F.lit(0.5))).alias("approx_median"))
