"""Readers for the lake's Parquet tables.

A lake folder holds one Parquet table per name (``<root>/<name>.parquet``).
Readers select only the columns a job needs so the scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "dataset_rows", "dataset_columns", "dataset_list", "report_log", "value_counts",
    "gold_types", "dictionary_lines", "training_examples", "service_requests",
)

SERVICE_REQUEST_COLUMNS = (
    "request_id", "created_date", "closed_date", "agency", "complaint_type", "descriptor",
    "location_type", "incident_zip", "incident_address", "street_name", "city", "borough",
    "latitude", "longitude", "location", "status", "loaded_at",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Read one lake table, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


class Lake:
    """The lake tables under one folder, read on demand."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str, *columns: str) -> DataFrame:
        return read_table(self.spark, self.root, name, *columns)

    def dataset_rows(self) -> DataFrame:
        return self.table("dataset_rows", "dataset_id", "row_no", "fields")

    def dataset_columns(self) -> DataFrame:
        return self.table("dataset_columns", "dataset_id", "column_index", "column_name")

    def dataset_list(self) -> DataFrame:
        return self.table("dataset_list", "dataset_id", "list_name")

    def report_log(self) -> DataFrame:
        return self.table("report_log", "dataset_id", "finished_at", "report_path")

    def value_counts(self) -> DataFrame:
        return self.table("value_counts", "file_name", "value", "n")

    def gold_types(self) -> DataFrame:
        return self.table("gold_types", "column_key", "column_type", "type2", "type3")

    def dictionary_lines(self) -> DataFrame:
        return self.table("dictionary_lines", "file_name", "line_no", "line")

    def training_examples(self) -> DataFrame:
        return self.table("training_examples", "example_id", "label", "example")

    def service_requests(self) -> DataFrame:
        # load times are instants; Parquet files without a time zone are read in the session's
        return self.table("service_requests", *SERVICE_REQUEST_COLUMNS).withColumn(
            "loaded_at", F.col("loaded_at").cast("timestamp"))
