"""Corpus-level operators: manifests, per-dataset summaries, duplicates and
staging of the cells as a partitioned columnar table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.functions.text import is_blank, trim_spaces_tabs_cr
from cellscope.operators.cells import dataset_headers
from cellscope.plans.joins import broadcast_if_small


def manifest_ids(manifest: DataFrame) -> DataFrame:
    """Distinct listed dataset ids, trimmed of spaces, tabs and CR; empty ids dropped."""
    ids = manifest.select(trim_spaces_tabs_cr(F.col("dataset_id")).alias("dataset_id"))
    return ids.where(F.col("dataset_id") != "").distinct()


def pending_datasets(manifest: DataFrame, reports: DataFrame) -> DataFrame:
    """Listed datasets with no report yet: the input of a resumed run."""
    done = reports.select(trim_spaces_tabs_cr(F.col("dataset_id")).alias("dataset_id"))
    return manifest_ids(manifest).join(done, "dataset_id", "left_anti")


def dataset_summary(manifest: DataFrame, rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Per listed dataset: file present, rows, header width, ragged rows and
    the share of blank cells.  Cells are counted per row from the fields
    array, without exploding rows into cells."""
    headers = dataset_headers(columns).select("dataset_id", "width")
    per_row = rows.join(broadcast_if_small(headers), "dataset_id", "left")
    width = F.coalesce(F.col("width"), F.lit(0))
    in_header = F.slice("fields", 1, F.greatest(width, F.lit(1)))
    blank_fields = F.when(width > 0, F.size(F.filter(in_header, lambda x: is_blank(x)))).otherwise(0)
    missing = F.greatest(width - F.size("fields"), F.lit(0))
    per_dataset = per_row.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(F.size("fields") != width, 1).otherwise(0)).cast("bigint").alias("n_ragged"),
        F.sum(F.when(width > 0, blank_fields + missing).otherwise(0)).cast("bigint").alias("n_blank"))
    listed = manifest_ids(manifest)
    out = (listed.join(headers, "dataset_id", "left").join(per_dataset, "dataset_id", "left"))
    n_rows = F.coalesce("n_rows", F.lit(0)).cast("bigint")
    n_cols = F.coalesce("width", F.lit(0)).cast("int")
    cells = n_rows * n_cols
    return out.select(
        "dataset_id", F.col("width").isNotNull().alias("has_file"), n_rows.alias("n_rows"),
        n_cols.alias("n_columns"),
        F.coalesce("n_ragged", F.lit(0)).cast("bigint").alias("n_ragged"),
        F.when(cells > 0, F.col("n_blank") / cells).alias("empty_share"))


def stage_cells(cells: DataFrame, path: str) -> DataFrame:
    """Write cells as Parquet partitioned by dataset and read them back.

    Only the partitions of the datasets being written are replaced, so
    restaging a dataset never duplicates its cells.  Cells are dealt out by
    dataset; adaptive execution then splits large datasets between as many tasks
    as their size asks for and lets one task write several small ones, so
    files are of even size.
    """
    (cells.hint("rebalance", "dataset_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dataset_id").parquet(path))
    # stated types: ids of digits only would come back as numbers
    return (cells.sparkSession.read.schema(cells.schema).parquet(path)
            .select("dataset_id", "row_no", "column_index", "column_name", "value"))


def _hash_sum(col) -> F.Column:
    # bag fingerprint: a sum of 64-bit hashes in decimal never overflows
    return F.sum(col.cast("decimal(38,0)"))


def duplicate_datasets(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Datasets with an identical header (names in order) and an identical
    multiset of rows.  Rows are compared through an order-free 128-bit bag
    fingerprint (row count plus two independent hash sums), computed with
    partial aggregation, so no dataset is gathered in one task."""
    headers = (columns.groupBy("dataset_id")
               .agg(F.sort_array(F.collect_list(F.struct("column_index", "column_name"))).alias("h"))
               .select("dataset_id", F.transform("h", lambda x: x["column_name"]).alias("names")))
    # Spark's hash skips NULL elements, so mark each element as value or NULL
    tagged = F.transform("fields", lambda x: F.coalesce(F.concat(F.lit("v"), x), F.lit("n")))
    fingerprints = rows.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        _hash_sum(F.xxhash64(tagged)).alias("h1"),
        _hash_sum(F.xxhash64(F.lit("row-fingerprint"), tagged)).alias("h2"))
    signed = headers.join(fingerprints, "dataset_id", "left").select(
        "dataset_id", "names",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce("h1", F.lit(0).cast("decimal(38,0)")).alias("h1"),
        F.coalesce("h2", F.lit(0).cast("decimal(38,0)")).alias("h2"))
    groups = (signed.groupBy("names", "n_rows", "h1", "h2")
              .agg(F.min("dataset_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") >= 2))
    return (signed.join(groups, ["names", "n_rows", "h1", "h2"])
            .select("dataset_id", "group_id", "group_size"))
