"""Readers for the labelling inputs: value/count files, vocabularies, hand
labels and training examples, as lake tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.sources.order import with_table_order

# Descriptive label names used in hand-labelling spreadsheets and their codes.
LABEL_NAMES = {
    "Person name (first, last or full)": "person_name",
    "Business or firm name": "business_name",
    "Telephone number": "phone_number",
    "Street address": "address",
    "Street name": "street_name",
    "City or town": "city",
    "Neighbourhood": "neighborhood",
    "Latitude/longitude pair": "lat_lon_cord",
    "Postal ZIP code": "zip_code",
    "Borough": "borough",
    "School name or abbreviation": "school_name",
    "Colour (names or codes)": "color",
    "Vehicle make": "car_make",
    "City agency or office": "city_agency",
    "Area of study": "area_of_study",
    "School subject or course": "subject_in_school",
    "School level or grade band": "school_level",
    "Web address": "website",
    "Building class code": "building_classification",
    "Vehicle body type": "vehicle_type",
    "Kind of location": "location_type",
    "Park or playground": "park_playground",
    "Other": "other",
}

LABEL_CODES = sorted(LABEL_NAMES.values())


def split_column_key(key: Column):
    """Split ``<dataset_id>.<column>`` at its first dot."""
    return (F.substring_index(key, ".", 1),
            F.regexp_extract(key, r"(?s)^[^.]*\.(.*)\z", 1))


def parse_count(raw: Column) -> Column:
    """A count written in decimal digits, spaces allowed around it; NULL if
    it is not a plain non-negative integer that fits in 64 bits."""
    t = F.regexp_replace(raw, r"^ +| +\z", "")
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("bigint"))


def load_value_counts(value_counts: DataFrame) -> DataFrame:
    """``freq`` rows of value/count files keyed by the file name.

    ``n`` is NULL where the written count is unreadable; use
    ``split_readable_counts`` to set those rows aside.
    """
    stem = F.regexp_replace("file_name", r"\.txt\.gz\z", "")
    dataset_id, column_name = split_column_key(stem)
    return value_counts.select(
        dataset_id.alias("dataset_id"), F.lit(0).alias("column_index"),
        column_name.alias("column_name"), "value", parse_count(F.col("n")).alias("n"))


def split_readable_counts(freq: DataFrame):
    """(rows with a readable count, rows whose count could not be read)."""
    return freq.where(F.col("n").isNotNull()), freq.where(F.col("n").isNull())


def load_dictionary(lines: DataFrame) -> DataFrame:
    """Labelled vocabulary ``(label, term)``: one term per line after the
    header, trailing blanks removed, empty lines skipped, duplicates kept."""
    term = F.regexp_replace("line", r"[ \t\r\n]+\z", "")
    return (lines.where((F.col("line_no") > 1) & (term != ""))
            .select(F.regexp_replace("file_name", r"\.csv\z", "").alias("label"), term.alias("term")))


def label_code(name: Column, names: dict = LABEL_NAMES, required: bool = False) -> Column:
    """Label code of a descriptive name; an unknown name fails the job.

    NULL and empty names give NULL unless the label is ``required``."""
    mapping = F.create_map(*[F.lit(x) for kv in names.items() for x in kv])
    code = F.try_element_at(mapping, name)
    known = F.coalesce(code, F.raise_error(F.concat(
        F.lit("unknown label name: "), F.coalesce(name, F.lit("NULL")))).cast("string"))
    return known if required else F.when(name.isNotNull() & (name != ""), known)


def load_ground_truth(gold: DataFrame) -> DataFrame:
    """Hand labels with codes: ``(dataset_id, column_name, label1..3, row_order)``."""
    ordered = with_table_order(gold)
    dataset_id, column_name = split_column_key(F.col("column_key"))
    return ordered.select(
        dataset_id.alias("dataset_id"), column_name.alias("column_name"),
        label_code(F.col("column_type"), required=True).alias("label1"),
        label_code(F.col("type2")).alias("label2"),
        label_code(F.col("type3")).alias("label3"),
        F.col("row_order").cast("bigint"))
