"""End-to-end jobs that write their outputs.

Every writer is distributed: reports are written by the executors, and a
single JSON document wrapping many entries is written as ordered text lines
(range-partitioned by entry key), so the document is the concatenation of
the part files in name order and no task or driver ever holds all entries.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellscope.operators import evaluate, semantic
from cellscope.operators.cells import dataset_headers
from cellscope.operators.classifier import NaiveBayesModel
from cellscope.operators.corpus import manifest_ids
from cellscope.plans.joins import broadcast_if_small
from cellscope.sources import files

# Labels of columns about persons, and what replaces their values in published datasets.
PERSONAL_LABELS = ("person_name", "phone_number", "address")
MASK = "***"

SEMANTIC_REPORT_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("semantic_types", T.ArrayType(T.StructType([
        T.StructField("semantic_type", T.StringType()),
        T.StructField("count", T.LongType()),
    ]))),
])


def write_items_document(items: DataFrame, path: str, opening: str, closing: str,
                         partitions: int | None = None) -> None:
    """Write JSON items ``(k, j)`` in order of ``k`` with commas between them, one per line."""
    spark = items.sparkSession
    first = items.agg(F.min("k")).first()[0]
    body = items.select(F.lit(1).alias("part"), "k",
                        F.when(F.col("k") == F.lit(first), F.col("j"))
                        .otherwise(F.concat(F.lit(","), F.col("j"))).alias("line"))
    edges = spark.createDataFrame([(0, None, opening), (2, None, closing)], "part int, k string, line string")
    lines = body.unionByName(edges.withColumn("k", F.col("k").cast(body.schema["k"].dataType)))
    n = partitions or max(1, spark.sparkContext.defaultParallelism)
    (lines.repartitionByRange(n, F.col("part"), F.asc_nulls_first("k"))
     .sortWithinPartitions("part", F.asc_nulls_first("k"))
     .select("line").write.mode("errorifexists").text(path))


def write_json_document(entries: DataFrame, path: str, field: str, order_by: str,
                        partitions: int | None = None) -> None:
    """Write ``{"<field>": [entry, ...]}`` with entries ordered by ``order_by``."""
    items = entries.select(F.col(order_by).alias("k"), F.to_json(F.struct(*entries.columns)).alias("j"))
    write_items_document(items, path, '{"%s":[' % field, "]}", partitions)


def write_labels_document(labelsets: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write ``{"<dataset>.<column>": [label, ...], ...}`` and read its members back.

    Each run writes a new version folder under ``path``; the newest version is the
    document, so a rerun replaces it and an interrupted run leaves the last one whole.
    """
    spark = labelsets.sparkSession
    name = F.concat("dataset_id", F.lit("."), "column_name")
    member = F.to_json(F.create_map(name, F.col("labels")))  # an object, of which the braces go
    items = labelsets.select(name.alias("k"), F.substring(member, F.lit(2), F.length(member) - 2).alias("j"))
    version = f"{path.rstrip('/')}/version={time.time_ns():020d}"
    write_items_document(items, version, "{", "}", partitions)
    return read_labels_document(spark, version)


def read_labels_document(spark: SparkSession, version: str) -> DataFrame:
    """``(column_name, labels)`` of a document written by ``write_labels_document``."""
    members = spark.read.text(version).where(~F.col("value").isin("{", "}"))
    parsed = F.from_json(F.concat(F.lit("{"), F.regexp_replace("value", "^,", ""), F.lit("}")),
                         "map<string, array<string>>")
    return members.select(F.explode(parsed).alias("column_name", "labels"))


def read_json_document_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a document written by ``write_json_document``, with their
    position, for checking or streaming it back in order."""
    from cellscope.sources.order import with_file_positions
    return (with_file_positions(spark.read.text(path))
            .select(F.col("file_path").alias("file"), F.col("file_pos").alias("row"),
                    F.col("value").alias("line")))


def semantic_reports(hist: DataFrame) -> DataFrame:
    """One report per labelled column: name and sorted (type, count) list."""
    return (hist.groupBy("dataset_id", "column_name")
            .agg(F.sort_array(F.collect_list(F.struct("semantic_type", "count"))).alias("semantic_types"))
            .select("dataset_id",
                    F.concat_ws(".", "dataset_id", "column_name").alias("column_name"),
                    "semantic_types"))


def write_semantic_reports(hist: DataFrame, path: str) -> None:
    """Write one JSON report line per column, grouped in folders by dataset."""
    (semantic_reports(hist).repartition("dataset_id")
     .write.mode("errorifexists").partitionBy("dataset_id").json(path))


def read_semantic_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read the per-column reports back with an explicit schema."""
    return spark.read.schema(SEMANTIC_REPORT_SCHEMA).json(path).select("column_name", "semantic_types")


def label_columns_job(freq: DataFrame, dictionary: DataFrame, model: NaiveBayesModel,
                      out: str) -> DataFrame:
    """Label every value, write per-column reports and quarantined lines.

    Returns the histogram ``(dataset_id, column_name, semantic_type, count)``.
    """
    good = freq.where(F.col("n").isNotNull())
    bad = freq.where(F.col("n").isNull())
    bad.write.mode("errorifexists").parquet(f"{out}/quarantine")
    labelled = semantic.label_values(good, dictionary, model)
    hist = semantic.semantic_type_counts(labelled, ["dataset_id", "column_name"])
    hist.write.mode("errorifexists").parquet(f"{out}/histogram")
    stored = freq.sparkSession.read.parquet(f"{out}/histogram")
    write_semantic_reports(stored, f"{out}/reports")
    return stored


def merge_reports_job(spark: SparkSession, reports: str, out: str) -> DataFrame:
    """Combine per-column reports into one catalog document."""
    catalog = read_semantic_reports(spark, reports)
    write_json_document(catalog, out, "predicted_types", "column_name")
    return catalog


def score_job(predicted: DataFrame, truth_sets: DataFrame, out: str) -> DataFrame:
    """Score predicted label sets against hand labels and write the metrics."""
    predicted.write.mode("errorifexists").json(f"{out}/predicted_labels")
    stored = predicted.sparkSession.read.schema(
        "dataset_id string, column_name string, labels array<string>").json(f"{out}/predicted_labels")
    scored = evaluate.scored_columns(stored, truth_sets)
    overlap = scored.select("dataset_id", "column_name", "common", "hit")
    evaluate.any_hit_accuracy(overlap).write.mode("errorifexists").json(f"{out}/accuracy")
    evaluate.label_precision_recall(stored, truth_sets).write.mode("errorifexists").json(f"{out}/precision_recall")
    evaluate.label_cardinality(stored, truth_sets).write.mode("errorifexists").json(f"{out}/label_counts")
    return scored


def profile_pending_job(rows: DataFrame, columns: DataFrame, manifest: DataFrame, reports: DataFrame,
                        out: str) -> DataFrame:
    """Profile every listed dataset that has no report yet and write one
    nested JSON profile per dataset (a folder per dataset).

    The typed frequencies of the pending datasets are checkpointed once in
    the shared folder and feed every statistic.  Returns the written
    profiles, read back.
    """
    from cellscope.operators import profile as profile_ops
    from cellscope.operators.cells import read_dataset_cells
    from cellscope.operators.corpus import pending_datasets

    pending = broadcast_if_small(pending_datasets(manifest, reports))
    todo_rows = rows.join(pending, "dataset_id", "left_semi")
    todo_columns = columns.join(pending, "dataset_id", "left_semi")
    typed = profile_ops.classify_cells(
        profile_ops.value_frequencies(read_dataset_cells(todo_rows, todo_columns))).checkpoint()
    docs = profile_ops.dataset_profiles(profile_ops.column_profiles(typed, todo_columns))
    (docs.withColumn("dataset", F.col("dataset_name"))
     .write.mode("errorifexists").partitionBy("dataset").json(out))
    schema = docs.schema
    return rows.sparkSession.read.schema(schema).json(out).select(*schema.names)


def _replace_datasets(df: DataFrame, path: str) -> DataFrame:
    """Write a table in one folder per dataset, replacing only the datasets in ``df``; read it back."""
    (df.withColumn("dataset", F.col("dataset_id")).hint("rebalance", "dataset")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dataset").parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _empty_datasets(stored: DataFrame, ids: DataFrame) -> None:
    """Replace the rows of the datasets ``ids`` in a table of ``_replace_datasets`` by none.

    Writing replaces only folders that get rows, so each of these few is written on its own.
    """
    folders = (stored.select("dataset_id", F.col("_metadata.file_path").alias("file"))
               .join(broadcast_if_small(ids), "dataset_id", "left_semi")
               .select(F.url_decode(F.replace(F.regexp_replace("file", "/[^/]*$", ""), F.lit("+"), F.lit("%2B"))).alias(
                   "folder")).distinct())
    for row in folders.toLocalIterator():
        (stored.where("false").write.mode("overwrite").option("partitionOverwriteMode", "static")
         .parquet(row.folder))


def ingest_datasets(spark: SparkSession, folder: str, out: str, manifest: DataFrame | None = None,
                    encoding: str = "ISO-8859-1") -> DataFrame:
    """Read raw dataset files into the lake folder ``out``; returns its ``dataset_rows``.

    With a ``manifest``, only listed datasets are read, each once; listed ids without
    a file are added to ``missing_datasets`` and stop nothing.  Reading a dataset
    again replaces its rows and its header, also if the file has kept nothing else.
    """
    listed = None if manifest is None else manifest_ids(manifest)
    rows, columns = files.read_tsv_datasets(spark, folder, encoding, listed)
    _replace_datasets(columns, f"{out}/dataset_columns.parquet")
    if listed is not None:
        missing = listed.join(files.dataset_files(spark, folder), "dataset_id", "left_anti")
        (missing.withColumn("checked_at", F.current_timestamp())
         .write.mode("append").parquet(f"{out}/missing_datasets.parquet"))
    stored = _replace_datasets(rows, f"{out}/dataset_rows.parquet")
    _empty_datasets(stored, columns.select("dataset_id").distinct().join(rows, "dataset_id", "left_anti"))
    return spark.read.schema(rows.schema).parquet(f"{out}/dataset_rows.parquet")


def ingest_value_counts(spark: SparkSession, folder: str, out: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Read raw value/count files into the new table ``value_counts`` of the lake folder ``out``."""
    found = files.read_value_count_files(spark, folder, encoding)
    found.write.mode("errorifexists").parquet(f"{out}/value_counts.parquet")
    return spark.read.schema(found.schema).parquet(f"{out}/value_counts.parquet")


def publish_masked(rows: DataFrame, columns: DataFrame, labelsets: DataFrame, out: str,
                   personal: tuple[str, ...] = PERSONAL_LABELS) -> DataFrame:
    """Write all well-formed rows with the fields of personal columns masked, and read them back.

    ``labelsets`` has the labels of every column.  Rows whose field count differs from
    the header may hold shifted fields: they are set aside under ``out`` and not published.
    """
    headers = dataset_headers(columns)
    widths = headers.join(
        labelsets.where(F.arrays_overlap("labels", F.array(*[F.lit(x) for x in personal])))
        .groupBy("dataset_id").agg(F.collect_set("column_index").alias("masked")), "dataset_id", "left"
    ).select("dataset_id", "width", F.coalesce("masked", F.array().cast("array<int>")).alias("masked"))
    checked = rows.join(broadcast_if_small(widths), "dataset_id", "left")
    whole = F.coalesce(F.size("fields") == F.col("width"), F.lit(False))
    checked.where(~whole).select(*rows.columns).write.mode("errorifexists").parquet(f"{out}/ragged")
    hidden = F.transform("fields", lambda x, i: F.when(
        x.isNotNull() & F.array_contains("masked", i), F.lit(MASK)).otherwise(x))
    published = checked.where(whole).select("dataset_id", "row_no", hidden.alias("fields"))
    published.write.mode("errorifexists").parquet(f"{out}/published")
    return rows.sparkSession.read.parquet(f"{out}/published")
