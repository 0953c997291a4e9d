"""Stored profiles: summaries that follow growing datasets, and one catalog of all reports.

Both are written as a new version beside the old ones.  The newest complete version is
the valid one, so a run that is interrupted or repeated never leaves half a result.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions.cell_types import EMPTY
from cellscope.operators import profile, summaries
from cellscope.operators.corpus import manifest_ids
from cellscope.plans.jobs import ingest_datasets, write_items_document
from cellscope.session import shared_dir

COLUMN_REPORT = (
    "column_index int", "column_name string", "n_non_empty bigint", "n_empty bigint", "n_distinct bigint",
    "frequent_values array<string>",
    "integers struct<count: bigint, min_value: decimal(38,0), max_value: decimal(38,0), mean: double, stddev: double>",
    "reals struct<count: bigint, min_value: double, max_value: double, mean: double, stddev: double>",
    "dates struct<count: bigint, min_value: string, max_value: string>",
    "texts struct<count: bigint, average_length: double, shortest_values: array<string>, longest_values: array<string>>")


def new_version(path: str) -> str:
    return f"{path.rstrip('/')}/version={time.time_ns():020d}"


def newest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the last version under ``path`` that was written completely."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/version=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return max((status.getPath().getParent().toString() for status in found or []), default=None)


def update_summaries(rows: DataFrame, path: str) -> DataFrame:
    """Add a delivery of dataset rows to the summaries stored under ``path``; returns all summaries.

    Only the delivery is read.  The part of it that belongs to one dataset is skipped if
    the same rows of that dataset were counted before.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    new, newest = summaries.summarize_rows(rows), newest_version(spark, path)
    if newest:
        stored = spark.read.schema(new.schema).parquet(newest)
        new = new.checkpoint()
        new = summaries.merge_summaries(stored, summaries.not_yet_counted(stored, new))
    version = new_version(path)
    new.write.parquet(version)
    return spark.read.schema(new.schema).parquet(version)


def column_reports(typed: DataFrame, columns: DataFrame) -> DataFrame:
    """The full profile of every header column, with one struct per cell type; NULL for types it lacks.

    ``typed`` is read by several aggregates; pass a materialized relation.
    """
    place = ["dataset_id", "column_index"]
    counts = typed.groupBy(*place).agg(
        F.sum(F.when(F.col("cell_type") == EMPTY, F.col("n")).otherwise(0)).alias("n_empty"),
        F.sum("n").alias("n_rows"), F.count("*").alias("n_distinct"))
    top = profile.frequent_values(typed.select(*profile.KEY, "value", "n")).groupBy(*place).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "value"))), lambda v: v["value"]).alias("frequent_values"))
    extremes = profile.shortest_longest_text(typed).groupBy(*place).agg(
        F.sort_array(F.collect_list(F.struct("side", "rank", "value"))).alias("found"))

    def side(name: str) -> Column:
        return F.transform(F.filter("found", lambda v: v["side"] == name), lambda v: v["value"])

    texts = profile.text_length_stats(typed).join(extremes, place).withColumn("shortest_values", side("shortest")).withColumn(
        "longest_values", side("longest"))
    moments = ["count", "min_value", "max_value", "mean", "stddev"]
    parts = {"integers": (profile.integer_stats(typed), moments), "reals": (profile.real_stats(typed), moments),
             "dates": (profile.datetime_ranges(typed), moments[:3]),
             "texts": (texts, ["count", "average_length", "shortest_values", "longest_values"])}
    out = columns.select(*profile.KEY).join(counts, place, "left").join(top, place, "left")
    for name, (stats, fields) in parts.items():
        out = out.join(stats.select(*place, F.struct(*fields).alias(name)), place, "left")
    n_empty = F.coalesce("n_empty", F.lit(0))
    return out.select(
        *profile.KEY, (F.coalesce("n_rows", F.lit(0)) - n_empty).alias("n_non_empty"), n_empty.alias("n_empty"),
        F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"),
        F.coalesce("frequent_values", F.array().cast("array<string>")).alias("frequent_values"), *parts)


def write_reports(reports: DataFrame, path: str) -> str:
    """One JSON report per dataset with its columns in header order, as a new version; returns its folder."""
    fields = [c for c in reports.columns if c != "dataset_id"]
    version = new_version(path)
    (reports.groupBy(F.col("dataset_id").alias("dataset_name")).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("columns"))
     .withColumn("dataset", F.col("dataset_name")).write.partitionBy("dataset").json(version))
    return version


def merge_profile_reports(spark: SparkSession, folders: list[str], out: str) -> str:
    """Combine profile reports into the document ``{"datasets": [...]}``, a new version under ``out``.

    Reports may differ in their fields, as those of other releases do, so they are kept
    as they are.  Of several reports on a dataset, that of the last folder is taken.
    """
    reports = None
    for place, folder in enumerate(folders):
        read = spark.read.text(folder).select(F.lit(place).alias("place"), F.parse_json("value").alias("report"))
        reports = read if reports is None else reports.unionByName(read)
    named = reports.select("place", F.try_variant_get("report", "$.dataset_name", "string").alias("k"),
                           F.to_json("report").alias("report"))
    version = new_version(out)
    write_items_document(named.groupBy("k").agg(F.max_by("report", "place").alias("j")), version, '{"datasets":[', "]}")
    return version


def read_catalog(spark: SparkSession, version: str) -> DataFrame:
    """One row per column of every dataset in a catalog document; fields that a report lacks are NULL."""
    lines = spark.read.text(version).where(~F.col("value").isin('{"datasets":[', "]}"))
    parsed = F.from_json(F.regexp_replace("value", "^,", ""), "dataset_name string, columns array<struct<" + ", ".join(
        field.replace(" ", ": ", 1) for field in COLUMN_REPORT) + ">>")
    return lines.select(parsed.alias("r")).select(F.col("r.dataset_name").alias("dataset_id"), F.inline("r.columns"))


def profile_raw_files(spark: SparkSession, folder: str, out: str, manifest: DataFrame | None = None,
                      encoding: str = "ISO-8859-1") -> DataFrame:
    """From raw dataset files to one catalog with the profile of every column; returns the catalog.

    The files become lake tables under ``out``, each dataset gets a report, and all
    reports are combined.  Listed ids without a file are noted in ``missing_datasets``.
    A rerun replaces the catalog.
    """
    lake = f"{out.rstrip('/')}/lake"
    rows = ingest_datasets(spark, folder, lake, manifest, encoding)
    columns = spark.read.schema("dataset_id string, column_index int, column_name string").parquet(
        f"{lake}/dataset_columns.parquet")
    if manifest is not None:
        listed = manifest_ids(manifest)
        rows, columns = (t.join(listed, "dataset_id", "left_semi") for t in (rows, columns))
    typed = profile.classify_cells(profile.value_frequencies_from_rows(rows, columns)).checkpoint()
    reports = write_reports(column_reports(typed, columns), f"{out}/reports")
    return read_catalog(spark, merge_profile_reports(spark, [reports], f"{out}/catalog"))
