"""Structured Streaming versions of the incremental jobs.

Each job reads Parquet files as they land in a folder, keeps its state in
Spark's checkpointed state store, and publishes its result table from
``foreachBatch`` under a path named by the batch id.  A restart with the same
checkpoint resumes where it stopped: a replayed batch rewrites the same
version, so nothing is lost or counted twice.  ``current_result`` reads the
newest complete version.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellscope.functions.text import clean_category, is_blank, trim_ws
from cellscope.operators import semantic
from cellscope.operators.cells import dataset_headers
from cellscope.operators.classifier import NaiveBayesModel
from cellscope.operators.service import is_open, parse_time
from cellscope.plans.joins import broadcast_if_small

# Bytes of files that one batch reads.
BATCH_BYTES = 512 * 1024 * 1024


def _versioned_writer(out: str):
    """foreachBatch sink that writes each batch's full result as a version."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/version={batch_id:012d}")
    return write


def _stored_versions(spark: SparkSession, out: str) -> DataFrame | None:
    """All versions written under ``out`` with their ``version`` column, found
    by partition discovery; None before the first batch."""
    try:
        return spark.read.parquet(out)
    except Exception as err:  # the folder does not exist yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def _version_at_most(spark: SparkSession, out: str, below: int | None) -> DataFrame | None:
    stored = _stored_versions(spark, out)
    if stored is None:
        return None
    # by folder, not by rows: the newest result may be empty
    versions = {int(v) for f in stored.inputFiles() for v in re.findall(r"/version=([0-9]+)/", f)}
    newest = max((v for v in versions if below is None or v < below), default=None)
    return None if newest is None else spark.read.parquet(f"{out}/version={newest:012d}")


def current_result(spark: SparkSession, out: str) -> DataFrame:
    """The newest version written by a streaming job's sink."""
    result = _version_at_most(spark, out, None)
    if result is None:
        raise FileNotFoundError(f"no result written under {out}")
    return result


def _run(query_builder, checkpoint: str, out: str):
    query = (query_builder.option("checkpointLocation", checkpoint)
             .foreachBatch(_versioned_writer(out))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def _source(spark: SparkSession, folder: str, schema: T.StructType, files_per_trigger: int | None) -> DataFrame:
    """Files of ``folder`` as a stream.  A batch takes up to ``BATCH_BYTES`` of them, or
    ``files_per_trigger`` files: each batch updates every partition of the state, so many
    small ones cost far more than their rows."""
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*limit).parquet(folder)


# ------------------------------------------------------ complaint windows

def complaint_windows(requests: DataFrame, watermark: str | None = None) -> DataFrame:
    """Distinct requests per one-hour window of opening time and cleaned
    complaint type.  Without a watermark no row is dropped for lateness."""
    # windows are cut on the wall-clock opening time, whatever the session zone
    opened = parse_time(F.col("created_date"))
    rows = (requests.select("request_id", opened.alias("opened"),
                            clean_category(F.col("complaint_type")).alias("complaint_type"))
            .where(F.col("opened").isNotNull())
            .withColumn("window_start", F.window("opened", "1 hour")["start"]))
    keys = ["request_id", "window_start", "complaint_type"]
    if watermark:
        # event-time watermarks need a zoned timestamp; windows stay wall-clock
        rows = rows.withColumn("event_time", F.col("opened").cast("timestamp")).withWatermark("event_time", watermark)
        keys.append("event_time")
    once = rows.dropDuplicates(keys)
    return (once.groupBy("window_start", "complaint_type")
            .agg(F.count(F.lit(1)).alias("n")))


def run_complaint_windows(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str,
                          out: str, files_per_trigger: int | None = None):
    stream = complaint_windows(_source(spark, source, schema, files_per_trigger))
    return _run(stream.writeStream.outputMode("complete"), checkpoint, out)


# ----------------------------------------------- open requests by borough

def _tie_key(columns: list[str]) -> Column:
    """Text that orders rows column by column, NULL first, as struct
    comparison does: each value is marked present or missing and the values
    are joined with a separator that sorts below every other character."""
    return F.concat_ws("\u0000", *[F.coalesce(F.concat(F.lit("1"), F.col(c)), F.lit("0")) for c in columns])


def current_open_requests(requests: DataFrame) -> DataFrame:
    """Cleaned ``borough`` of each request that is open in its newest version (state kept
    per request id).  Rows tied on load time are ordered by their other columns, as in the
    batch upsert."""
    others = [c for c in requests.columns if c not in ("request_id", "loaded_at")]
    version = F.struct(
        "loaded_at", _tie_key(others).alias("tie"), clean_category(F.col("borough")).alias("borough"),
        is_open(F.col("closed_date")).alias("is_open"))
    return (requests.groupBy("request_id").agg(F.max(version).alias("r"))
            .where("r.is_open").select("r.borough"))


def run_open_requests_by_borough(spark: SparkSession, source: str, schema: T.StructType,
                                 checkpoint: str, out: str, files_per_trigger: int | None = None):
    """Keep a live count of open requests per borough."""
    write = _versioned_writer(out)

    def count(batch: DataFrame, batch_id: int) -> None:
        write(batch.groupBy("borough").agg(F.count(F.lit(1)).alias("n_open")), batch_id)

    query = (current_open_requests(_source(spark, source, schema, files_per_trigger))
             .writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
             .foreachBatch(count).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def _latest_before(spark: SparkSession, out: str, batch_id: int) -> DataFrame | None:
    return _version_at_most(spark, out, batch_id)


def open_counts(result: DataFrame) -> DataFrame:
    """Boroughs with at least one open request."""
    return result.where(F.col("n_open") > 0).select("borough", F.col("n_open").cast("bigint"))


# ------------------------------------------------- column completeness

def completeness_stream(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Running rows and empty cells per column of arriving dataset rows
    (stream-static join with the headers)."""
    headers = broadcast_if_small(dataset_headers(columns).select("dataset_id", "header"))
    cells = rows.join(headers, "dataset_id").select(
        "dataset_id", F.inline(F.transform("header", lambda h: F.struct(
            h["column_index"].alias("column_index"), h["column_name"].alias("column_name"),
            F.get("fields", h["column_index"]).alias("value")))))
    return (cells.groupBy("dataset_id", "column_index", "column_name")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum(F.when(is_blank(F.col("value")), 1).otherwise(0)).cast("bigint").alias("n_empty"))
            .withColumn("n_non_empty", F.col("n_rows") - F.col("n_empty")))


def run_column_completeness(spark: SparkSession, source: str, schema: T.StructType, columns: DataFrame,
                            checkpoint: str, out: str, files_per_trigger: int | None = None):
    stream = completeness_stream(_source(spark, source, schema, files_per_trigger), columns)
    return _run(stream.writeStream.outputMode("complete"), checkpoint, out)


# ---------------------------------------------------- label value files

def run_label_value_files(spark: SparkSession, source: str, schema: T.StructType, dictionary: DataFrame,
                          model: NaiveBayesModel, checkpoint: str, out: str,
                          files_per_trigger: int | None = None):
    """Label value/count lines as they arrive and keep each column's
    histogram current.  Vocabulary and model are computed once and reused
    by every batch."""
    from cellscope.sources.labelling import load_value_counts

    dictionary = dictionary.checkpoint()
    model = NaiveBayesModel(weights=model.weights.checkpoint(), classes=model.classes.checkpoint(),
                            alpha=model.alpha)
    lines = _source(spark, source, schema, files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        freq = load_value_counts(batch).where(F.col("n").isNotNull())
        labelled = semantic.label_values(freq, dictionary, model)
        change = semantic.semantic_type_counts(labelled, ["dataset_id", "column_name"])
        previous = _latest_before(spark, out, batch_id)
        merged = change if previous is None else (
            previous.unionByName(change).groupBy("dataset_id", "column_name", "semantic_type")
            .agg(F.sum("count").cast("bigint").alias("count")))
        merged.write.mode("overwrite").parquet(f"{out}/version={batch_id:012d}")

    query = (lines.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(apply).trigger(availableNow=True).start())
    query.awaitTermination()
    return query
