"""One function per query over a lake folder.

Each function takes a SparkSession and the folder holding the lake's Parquet
tables and returns a DataFrame; nothing is collected.  Jobs that must also
write outputs (reports, staged tables, quarantine) write under the session's
shared folder (``spark.checkpoint.dir``) and return what they wrote, read
back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions import rules
from cellscope.operators import cells as cells_ops
from cellscope.operators import (
    classifier, corpus, dependencies, evaluate, fuzzy, profile, semantic, service, similarity, sketches,
)
from cellscope.plans import graph, jobs
from cellscope.session import new_work_path, shared_dir
from cellscope.sources import labelling
from cellscope.sources.lake import Lake


def _cells(lake: Lake) -> DataFrame:
    return cells_ops.read_dataset_cells(lake.dataset_rows(), lake.dataset_columns())


def _freq(lake: Lake) -> DataFrame:
    return profile.value_frequencies_from_rows(lake.dataset_rows(), lake.dataset_columns())


def _typed(lake: Lake) -> DataFrame:
    return profile.classify_cells(_freq(lake))


def _typed_shared(lake: Lake) -> DataFrame:
    """Typed frequencies written once to the shared checkpoint folder, for
    queries that read them more than once (the write also cuts lineage, so a
    lost executor never recomputes the cell explode)."""
    shared_dir(lake.spark)
    return _typed(lake).checkpoint()


# ---------------------------------------------------------------- profiling

def read_dataset_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every dataset row as one cell per header column."""
    return _cells(Lake(spark, root))


def value_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Cells per column and distinct value, NULL included."""
    return _freq(Lake(spark, root))


def column_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Rows, empty and non-empty cells of every header column."""
    lake = Lake(spark, root)
    return profile.column_completeness_from_rows(lake.dataset_rows(), lake.dataset_columns())


def distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct values of every header column, NULL counted once."""
    lake = Lake(spark, root)
    return profile.distinct_counts(_freq(lake), lake.dataset_columns())


def frequent_values(spark: SparkSession, root: str) -> DataFrame:
    """The five most frequent values of every column."""
    return profile.frequent_values(_freq(Lake(spark, root)))


def profile_basic(spark: SparkSession, root: str) -> DataFrame:
    """Light profile of every column (only NULL is empty)."""
    lake = Lake(spark, root)
    return profile.profile_basic(_freq(lake), lake.dataset_columns())


def cell_types(spark: SparkSession, root: str) -> DataFrame:
    """Cell type of every distinct value of every column."""
    return _typed(Lake(spark, root)).select(*profile.KEY, "value", "n", "cell_type")


def type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty cells per column and cell type."""
    return profile.type_counts(_typed(Lake(spark, root)))


def integer_stats(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of the integer cells of each column."""
    return profile.integer_stats(_typed_shared(Lake(spark, root)))


def real_stats(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of the real-number cells of each column."""
    return profile.real_stats(_typed_shared(Lake(spark, root)))


def numeric_stats(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of integer and real cells pooled."""
    return profile.numeric_stats(_typed_shared(Lake(spark, root)))


def datetime_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest date/time of each column."""
    return profile.datetime_ranges(_typed(Lake(spark, root)))


def text_length_stats(spark: SparkSession, root: str) -> DataFrame:
    """Text cells per column and their mean length."""
    return profile.text_length_stats(_typed(Lake(spark, root)))


def shortest_longest_text(spark: SparkSession, root: str) -> DataFrame:
    """Five shortest and five longest text cells per column."""
    return profile.shortest_longest_text(_typed_shared(Lake(spark, root)))


def alphabetical_text_extremes(spark: SparkSession, root: str) -> DataFrame:
    """First and last five text cells per column in code-point order."""
    return profile.alphabetical_text_extremes(_typed_shared(Lake(spark, root)))


def normalize_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct date/time value of the corpus, normalized."""
    return profile.normalize_dates(_typed(Lake(spark, root)))


def nonconforming_values(spark: SparkSession, root: str) -> DataFrame:
    """Values whose type differs from their column's dominant type."""
    return profile.nonconforming_values(_typed_shared(Lake(spark, root)))


def column_type_summary(spark: SparkSession, root: str) -> DataFrame:
    """Dominant type, its share and the number of mixed types per column."""
    lake = Lake(spark, root)
    return profile.column_type_summary(_typed(lake), lake.dataset_columns())


def dataset_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The nested profile document of every dataset with a header."""
    lake = Lake(spark, root)
    return profile.dataset_profiles(profile.column_profiles(_typed_shared(lake), lake.dataset_columns()))


def profile_pending_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Resumed profiling run: nested profiles of listed datasets without a
    report, written as one JSON document per dataset."""
    lake = Lake(spark, root)
    return jobs.profile_pending_job(lake.dataset_rows(), lake.dataset_columns(), lake.dataset_list(),
                                    lake.report_log(), new_work_path(spark, "profiles"))


def infer_column_types(spark: SparkSession, root: str) -> DataFrame:
    """Storage type a schema-inferring reader would give each column."""
    lake = Lake(spark, root)
    return profile.infer_column_types(_freq(lake), lake.dataset_columns())


# ------------------------------------------------------------ labelling inputs

def _value_freq(lake: Lake) -> DataFrame:
    return labelling.load_value_counts(lake.value_counts())


def _readable_value_freq(lake: Lake) -> DataFrame:
    return labelling.split_readable_counts(_value_freq(lake))[0]


def _dictionary(lake: Lake) -> DataFrame:
    return labelling.load_dictionary(lake.dictionary_lines())


def _ground_truth(lake: Lake) -> DataFrame:
    return labelling.load_ground_truth(lake.table("gold_types"))


def _model(lake: Lake) -> classifier.NaiveBayesModel:
    return classifier.train_value_classifier(lake.training_examples())


def load_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Value/count lines keyed by dataset and column from the file name;
    lines whose count cannot be read are also written to a quarantine table."""
    freq = _value_freq(Lake(spark, root))
    _, unreadable = labelling.split_readable_counts(freq)
    unreadable.write.parquet(new_work_path(spark, "unreadable-counts"))
    return freq


def load_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Labelled vocabulary, one term per dictionary line."""
    return _dictionary(Lake(spark, root))


def load_ground_truth(spark: SparkSession, root: str) -> DataFrame:
    """Hand labels with label codes and file order."""
    return _ground_truth(Lake(spark, root))


def keyword_shadowed_terms(spark: SparkSession, root: str) -> DataFrame:
    """Vocabulary terms a pattern or keyword rule labels first."""
    terms = _dictionary(Lake(spark, root)).distinct()
    return (terms.select("label", "term", rules.label_by_rules(F.col("term")).alias("rule_label"))
            .where(F.col("rule_label").isNotNull()))


def dictionary_term_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Terms listed under two or more labels."""
    d = _dictionary(Lake(spark, root))
    return (d.groupBy("term")
            .agg(F.sort_array(F.collect_set("label")).alias("labels"), F.count(F.lit(1)).alias("n_lines"))
            .where(F.size("labels") >= 2))


# ------------------------------------------------------------------ cascade

def pattern_labels(spark: SparkSession, root: str) -> DataFrame:
    """Phone, ZIP, coordinate and website labels of value-count values."""
    f = _value_freq(Lake(spark, root))
    return f.select("dataset_id", "column_name", "value", "n",
                    rules.label_by_pattern(F.col("value")).alias("label"))


def keyword_labels(spark: SparkSession, root: str) -> DataFrame:
    """Keyword-rule labels of value-count values."""
    f = _value_freq(Lake(spark, root))
    return f.select("dataset_id", "column_name", "value", "n",
                    rules.label_by_keyword(F.col("value")).alias("label"))


def phonetic_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Same-Soundex vocabulary terms of each distinct value, with distances."""
    lake = Lake(spark, root)
    return fuzzy.phonetic_candidates(_value_freq(lake), _dictionary(lake))


def nearest_terms(spark: SparkSession, root: str) -> DataFrame:
    """Closest same-sounding term within edit distance 3 per value."""
    lake = Lake(spark, root)
    return fuzzy.nearest_terms(_value_freq(lake), _dictionary(lake))


def dictionary_labels(spark: SparkSession, root: str) -> DataFrame:
    """Pattern, keyword, then dictionary label of every value-count row."""
    lake = Lake(spark, root)
    f = _value_freq(lake)
    labelled = semantic.label_values(f, _dictionary(lake), None)
    return labelled.select("dataset_id", "column_name", "value", "n", F.col("semantic_type").alias("label")).withColumn(
        "label", F.when(F.col("value").isNotNull(), F.col("label")))


def label_values(spark: SparkSession, root: str) -> DataFrame:
    """Four-stage label and deciding stage of every value-count row."""
    lake = Lake(spark, root)
    labelled = semantic.label_values(_value_freq(lake), _dictionary(lake), _model(lake))
    return labelled.select("dataset_id", "column_name", "value", "n", "semantic_type", "stage")


def _hist(lake: Lake) -> DataFrame:
    labelled = semantic.label_values(_readable_value_freq(lake), _dictionary(lake), _model(lake))
    return semantic.semantic_type_counts(labelled, ["dataset_id", "column_name"])


def label_columns(spark: SparkSession, root: str) -> DataFrame:
    """Semantic typing job: cells per labelled column and semantic type.

    Vocabulary and model are built once; unreadable counts are quarantined;
    one JSON report per column is written."""
    lake = Lake(spark, root)
    return jobs.label_columns_job(_value_freq(lake), _dictionary(lake), _model(lake),
                                  new_work_path(spark, "labels"))


def label_corpus_columns(spark: SparkSession, root: str) -> DataFrame:
    """The labelling cascade applied to the corpus columns' own values."""
    lake = Lake(spark, root)
    labelled = semantic.label_values(_freq(lake), _dictionary(lake), _model(lake))
    return semantic.semantic_type_counts(labelled, profile.KEY)


# --------------------------------------------------------------- classifier

def char_ngrams(spark: SparkSession, root: str) -> DataFrame:
    """Character 3- to 7-gram counts of each training example."""
    return classifier.example_ngrams(Lake(spark, root).training_examples())


def encode_labels(spark: SparkSession, root: str) -> DataFrame:
    """Training labels and 'other' numbered in sorted order."""
    return classifier.encode_labels(Lake(spark, root).training_examples())


def train_value_classifier(spark: SparkSession, root: str) -> DataFrame:
    """The fitted naive Bayes model as a table."""
    return _model(Lake(spark, root)).table()


def predict_value_labels(spark: SparkSession, root: str) -> DataFrame:
    """Model label of each distinct value of the value-count files."""
    lake = Lake(spark, root)
    return classifier.predict_value_labels(_value_freq(lake), _model(lake))


def classifier_holdout_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy per label on a held-out fifth of the examples."""
    return classifier.holdout_accuracy(Lake(spark, root).training_examples())


# --------------------------------------------------------------- evaluation

def _predicted_sets(lake: Lake) -> DataFrame:
    return semantic.dominant_labels(_hist(lake), ["dataset_id", "column_name"])


def _truth_sets(lake: Lake) -> DataFrame:
    return evaluate.truth_label_sets(_ground_truth(lake))


def dominant_labels(spark: SparkSession, root: str) -> DataFrame:
    """One to three labels per column by the gap rule."""
    return _predicted_sets(Lake(spark, root))


def truth_label_sets(spark: SparkSession, root: str) -> DataFrame:
    """Hand-label list per column, the last row winning."""
    return _truth_sets(Lake(spark, root))


def label_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Labels shared by prediction and truth per hand-labelled column."""
    lake = Lake(spark, root)
    return evaluate.label_overlap(_predicted_sets(lake), _truth_sets(lake))


def any_hit_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of hand-labelled columns with a correct predicted label."""
    lake = Lake(spark, root)
    return evaluate.any_hit_accuracy(evaluate.label_overlap(_predicted_sets(lake), _truth_sets(lake)))


def label_precision_recall(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall per semantic label."""
    lake = Lake(spark, root)
    return evaluate.label_precision_recall(_predicted_sets(lake), _truth_sets(lake))


def label_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Columns with one, two or three labels, truth and predicted."""
    lake = Lake(spark, root)
    return evaluate.label_cardinality(_predicted_sets(lake), _truth_sets(lake))


def label_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of first truth and first predicted labels."""
    lake = Lake(spark, root)
    return evaluate.label_confusion(_predicted_sets(lake), _truth_sets(lake))


def export_truth_labels(spark: SparkSession, root: str) -> DataFrame:
    """Hand labels per column, written as one document under actual_types."""
    t = _truth_sets(Lake(spark, root))
    rows = t.select(F.concat_ws(".", "dataset_id", "column_name").alias("column_name"),
                    F.col("labels").alias("manual_labels"))
    jobs.write_json_document(rows, new_work_path(spark, "truth-labels"), "actual_types", "column_name")
    return rows


def write_labels_json(spark: SparkSession, root: str) -> DataFrame:
    """Predicted labels of every labelled column, written as one JSON object and read back."""
    return jobs.write_labels_document(_predicted_sets(Lake(spark, root)), new_work_path(spark, "label-sets"))


def merge_semantic_reports(spark: SparkSession, root: str) -> DataFrame:
    """Per-column semantic reports, read back with an explicit schema and
    combined into one catalog document under predicted_types."""
    lake = Lake(spark, root)
    out = new_work_path(spark, "labels")
    jobs.label_columns_job(_value_freq(lake), _dictionary(lake), _model(lake), out)
    return jobs.merge_reports_job(spark, f"{out}/reports", f"{out}/catalog")


# ---------------------------------------------------------- service requests

def _requests(lake: Lake) -> DataFrame:
    return lake.service_requests()


def _current(lake: Lake) -> DataFrame:
    return service.latest_versions(_requests(lake))


def response_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours from opening to closing of every export row."""
    return service.response_hours(_requests(Lake(spark, root))).select("request_id", "loaded_at", "hours")


def service_response_by_zip(spark: SparkSession, root: str) -> DataFrame:
    """Mean response hours per incident ZIP over all export rows."""
    r = service.response_hours(Lake(spark, root).table("service_requests", "created_date", "closed_date",
                                                       "incident_zip"))
    return service.mean_response_by_group(r, "incident_zip")


COMPLAINT = "NOISE - HOUSEHOLD"


def count_borough_complaints(spark: SparkSession, root: str) -> DataFrame:
    """Requests of one complaint type in one borough (the first upper-case
    borough name in byte order)."""
    r = Lake(spark, root).table("service_requests", "borough", "complaint_type")
    chosen = (r.where(F.col("borough").rlike(r"^[A-Z ]+$"))
              .agg(F.min("borough").alias("chosen_borough")))
    counted = (r.where(F.col("complaint_type") == F.lit(COMPLAINT))
               .groupBy("borough").agg(F.count(F.lit(1)).alias("n")))
    return (chosen.join(counted, chosen["chosen_borough"] == counted["borough"], "left")
            .select(F.col("chosen_borough").alias("borough"), F.lit(COMPLAINT).alias("complaint_type"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def count_requests_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Requests of one complaint type per borough as written."""
    r = Lake(spark, root).table("service_requests", "borough", "complaint_type")
    return service.count_requests(r, F.col("complaint_type") == F.lit(COMPLAINT), ("borough",))


def latest_request_versions(spark: SparkSession, root: str) -> DataFrame:
    """One current row per request, the latest load winning."""
    return _current(Lake(spark, root))


def mean_response_by_type_borough(spark: SparkSession, root: str) -> DataFrame:
    """Response-time summary per cleaned complaint type and borough."""
    return service.mean_response_by_type_borough(_current(Lake(spark, root)))


def negative_response_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per agency: negative, unreadable and open requests."""
    return service.negative_response_counts(_current(Lake(spark, root)))


def invalid_zip_requests(spark: SparkSession, root: str) -> DataFrame:
    """Per borough: requests with a missing or malformed ZIP."""
    return service.invalid_zip_requests(_current(Lake(spark, root)))


def monthly_request_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests opened per month and cleaned complaint type."""
    return service.monthly_request_counts(_current(Lake(spark, root)))


def open_requests_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Current open requests per borough."""
    return service.open_requests_by_borough(_current(Lake(spark, root)))


def daily_open_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Requests open at the end of each day, per borough."""
    return service.daily_open_backlog(_current(Lake(spark, root)))


def approx_response_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of hours per complaint type."""
    return service.approx_response_quantiles(_current(Lake(spark, root)))


# ------------------------------------------------------------------ corpus

def quarantine_ragged_rows(spark: SparkSession, root: str) -> DataFrame:
    """Validation job: rows with a wrong field count or no header are written
    to a quarantine table, well-formed rows to their own table for
    profiling; returns the quarantined rows, read back."""
    lake = Lake(spark, root)
    rows, columns = lake.dataset_rows(), lake.dataset_columns()
    headers = cells_ops.dataset_headers(columns)
    out = new_work_path(spark, "validated")
    cells_ops.ragged_rows(rows, columns, headers).write.parquet(f"{out}/quarantine")
    cells_ops.well_formed_rows(rows, columns, headers).write.parquet(f"{out}/rows")
    return spark.read.parquet(f"{out}/quarantine")


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per listed dataset: file present, rows, width, ragged rows, blank share."""
    lake = Lake(spark, root)
    return corpus.dataset_summary(lake.dataset_list(), lake.dataset_rows(), lake.dataset_columns())


def pending_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Listed datasets that still have no report."""
    lake = Lake(spark, root)
    return corpus.pending_datasets(lake.dataset_list(), lake.report_log())


def stage_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Cells written once as a table partitioned by dataset, read back."""
    return corpus.stage_cells(_cells(Lake(spark, root)), new_work_path(spark, "staged-cells"))


def duplicate_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Datasets published more than once (same header, same rows)."""
    lake = Lake(spark, root)
    return corpus.duplicate_datasets(lake.dataset_rows(), lake.dataset_columns())


def functional_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each column of a dataset determines each other one."""
    lake = Lake(spark, root)
    return dependencies.functional_dependencies(lake.dataset_rows(), lake.dataset_columns())


def publish_masked_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Datasets with the values of personal columns masked; ragged rows are set aside."""
    lake = Lake(spark, root)
    labelsets = semantic.dominant_labels(label_corpus_columns(spark, root), profile.KEY)
    return jobs.publish_masked(lake.dataset_rows(), lake.dataset_columns(), labelsets,
                               new_work_path(spark, "masked"))


# ------------------------------------------------- sketches and similarity

def _value_sets_shared(lake: Lake) -> DataFrame:
    """Distinct trimmed values per column, written once to the checkpoint
    folder: the join-discovery plans read them several times."""
    shared_dir(lake.spark)
    return similarity.column_value_sets(_cells(lake)).checkpoint()


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct values per column."""
    lake = Lake(spark, root)
    return sketches.approx_distinct_counts_from_rows(lake.dataset_rows(), lake.dataset_columns())


def approx_frequent_values(spark: SparkSession, root: str) -> DataFrame:
    """Values holding at least one percent of their column, from a sketch."""
    lake = Lake(spark, root)
    return sketches.approx_frequent_values_from_rows(lake.dataset_rows(), lake.dataset_columns())


def joinable_columns(spark: SparkSession, root: str) -> DataFrame:
    """Column pairs across datasets with value-set Jaccard >= 0.5."""
    return similarity.joinable_columns(_value_sets_shared(Lake(spark, root)))


def approx_joinable_columns(spark: SparkSession, root: str) -> DataFrame:
    """Column pairs whose MinHash-estimated Jaccard is >= 0.5."""
    return similarity.approx_joinable_columns(_value_sets_shared(Lake(spark, root)))


def joinable_column_groups(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of joinable columns."""
    pairs = joinable_columns(spark, root)
    ids = lambda ds, ci: F.concat_ws("/", F.col(ds), F.col(ci).cast("string"))
    edges = pairs.select(ids("left_dataset_id", "left_column_index").alias("src"),
                         ids("right_dataset_id", "right_column_index").alias("dst"))
    comps = graph.connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (comps.join(sizes, "component")
            .select(F.regexp_extract("vertex", r"^(.*)/[0-9]+$", 1).alias("dataset_id"),
                    F.regexp_extract("vertex", r"/([0-9]+)$", 1).cast("int").alias("column_index"),
                    F.col("component").alias("group_id"), "group_size"))


def fuzzy_value_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Spelling-variant clusters within each labelled column."""
    return fuzzy.fuzzy_value_clusters(_value_freq(Lake(spark, root)))


# ------------------------------------------------------------------- jobs

def score_column_labels(spark: SparkSession, root: str) -> DataFrame:
    """Evaluation job: scored label sets, with metrics written out."""
    lake = Lake(spark, root)
    return jobs.score_job(_predicted_sets(lake), _truth_sets(lake), new_work_path(spark, "scores"))
