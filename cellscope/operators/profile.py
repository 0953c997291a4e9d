"""Column profiling over the cells relation.

The central relation is ``freq``: one row per column key and distinct value
with its number of cells ``n``.  It is built with one partially aggregated
shuffle, after which every statistic is weighted by ``n`` — so parsing and
typing run once per distinct value, and a hot value costs one row per map
task instead of one row per cell.  Per-column rankings use a row-number
filter that Spark plans as a window group limit before and after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.functions.cell_types import (
    DATETIME, EMPTY, INTEGER, REAL, TEXT, TYPE_ORDER, epoch_seconds, format_datetime, type_rank,
    with_cell_types,
)
from cellscope.functions.text import is_blank
from cellscope.plans.joins import join_on_heavy_key

KEY = ["dataset_id", "column_index", "column_name"]


def header_columns(columns: DataFrame) -> DataFrame:
    """Every header column key, including those of datasets without rows."""
    return columns.select(*KEY)


def value_frequencies(cells: DataFrame) -> DataFrame:
    """``freq``: cells per column key and distinct value (NULL is a value)."""
    return cells.groupBy(*KEY, "value").agg(F.count(F.lit(1)).alias("n"))


def column_completeness(cells: DataFrame, columns: DataFrame, empty: str = "blank") -> DataFrame:
    """Rows, empty cells and non-empty cells of every header column.

    ``empty='blank'`` counts NULL and whitespace-only cells as empty;
    ``empty='null'`` counts only NULL.
    """
    blank = is_blank(F.col("value")) if empty == "blank" else F.col("value").isNull()
    agg = (cells.groupBy("dataset_id", "column_index")
           .agg(F.count(F.lit(1)).alias("n_rows"),
                F.sum(F.when(blank, 1).otherwise(0)).cast("bigint").alias("n_empty")))
    out = header_columns(columns).join(agg, ["dataset_id", "column_index"], "left")
    n_rows = F.coalesce("n_rows", F.lit(0)).cast("bigint")
    n_empty = F.coalesce("n_empty", F.lit(0)).cast("bigint")
    return out.select(*KEY, n_rows.alias("n_rows"), n_empty.alias("n_empty"),
                      (n_rows - n_empty).alias("n_non_empty"))


def distinct_counts(freq: DataFrame, columns: DataFrame) -> DataFrame:
    """Exact distinct values per header column, NULL counted once."""
    agg = freq.groupBy("dataset_id", "column_index").agg(F.count(F.lit(1)).alias("n_distinct"))
    return (header_columns(columns).join(agg, ["dataset_id", "column_index"], "left")
            .select(*KEY, F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct")))


def frequent_values(freq: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent values per column, ties by value with NULL first."""
    w = Window.partitionBy(*KEY).orderBy(F.desc("n"), F.asc_nulls_first("value"))
    return (freq.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(*KEY, F.col("rank").cast("int"), "value", "n"))


def profile_basic(freq: DataFrame, columns: DataFrame, k: int = 5) -> DataFrame:
    """Light profile from ``freq``: non-empty and empty (NULL only), distinct
    and top values."""
    per_col = (freq.groupBy("dataset_id", "column_index")
               .agg(F.sum("n").alias("n_rows"),
                    F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("n_empty"),
                    F.count(F.lit(1)).alias("n_distinct")))
    top = (frequent_values(freq, k)
           .groupBy("dataset_id", "column_index")
           .agg(F.sort_array(F.collect_list(F.struct("rank", "value"))).alias("top")))
    out = (header_columns(columns)
           .join(per_col, ["dataset_id", "column_index"], "left")
           .join(top, ["dataset_id", "column_index"], "left"))
    n_rows = F.coalesce("n_rows", F.lit(0)).cast("bigint")
    n_empty = F.coalesce("n_empty", F.lit(0)).cast("bigint")
    return out.select(
        *KEY, (n_rows - n_empty).alias("n_non_empty"), n_empty.alias("n_empty"),
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        F.coalesce(F.transform("top", lambda t: t["value"]),
                   F.array().cast("array<string>")).alias("frequent_values"))


def classify_cells(freq: DataFrame) -> DataFrame:
    """Add ``cell_type`` to every distinct value of ``freq``, with the staged
    ``t`` (trimmed), ``x`` (double) and ``ts`` (timestamp) it was decided from."""
    return with_cell_types(freq)


def filter_by_cell_type(typed: DataFrame, *types: str) -> DataFrame:
    """Keep values of the given cell types.

    The test also reads the count ``n``, so the optimizer keeps it above the
    frequency aggregate: values are typed once per distinct value rather than
    once per cell.
    """
    return typed.where(F.when(F.col("n") > 0, F.col("cell_type")).isin(*types))


def type_counts(typed: DataFrame) -> DataFrame:
    """Non-empty cells per column and cell type."""
    return (typed.where(F.when(F.col("n") > 0, F.col("cell_type")) != EMPTY)
            .groupBy(*KEY, "cell_type").agg(F.sum("n").cast("bigint").alias("count")))


def _moment_stats(values: DataFrame, x: str, min_max: str) -> DataFrame:
    """Weighted count, min, max, mean and sample stddev of ``x`` per column.

    Two passes: the mean is computed first and joined back, because the
    one-pass sum of squares loses precision on large, close values such as
    identifiers.  The per-column side is small; adaptive execution broadcasts
    it once its measured size is known.  ``values`` is read twice, so callers
    pass a materialized relation when it is expensive to recompute.
    """
    first = (values.groupBy(*KEY)
             .agg(F.sum("n").cast("bigint").alias("count"),
                  F.min(min_max).alias("min_value"), F.max(min_max).alias("max_value"),
                  (F.sum(F.col("n") * F.col(x)) / F.sum("n")).alias("mean")))
    second = (values.join(first.select(*KEY, "mean"), KEY)
              .groupBy(*KEY)
              .agg(F.sum(F.col("n") * F.pow(F.col(x) - F.col("mean"), 2)).alias("m2")))
    out = first.join(second, KEY)
    stddev = F.when(F.col("count") > 1, F.sqrt(F.col("m2") / (F.col("count") - 1))).otherwise(F.lit(0.0))
    return out.select(*KEY, "count", "min_value", "max_value", "mean", stddev.alias("stddev"))


def integer_stats(typed: DataFrame) -> DataFrame:
    """Statistics of integer cells; min and max as decimal(38,0)."""
    ints = (filter_by_cell_type(typed, INTEGER)
            .select(*KEY, "n", F.regexp_replace("t", r"^\+", "").try_cast("decimal(38,0)").alias("d"))
            .withColumn("x", F.col("d").cast("double")))
    return _moment_stats(ints, "x", "d")


def real_stats(typed: DataFrame) -> DataFrame:
    """Statistics of real-number cells, as doubles."""
    reals = filter_by_cell_type(typed, REAL).select(*KEY, "n", "x")
    return _moment_stats(reals, "x", "x")


def numeric_stats(typed: DataFrame) -> DataFrame:
    """Statistics of integer and real cells pooled, as doubles."""
    nums = filter_by_cell_type(typed, INTEGER, REAL).select(*KEY, "n", "x")
    return _moment_stats(nums, "x", "x")


def datetime_ranges(typed: DataFrame) -> DataFrame:
    """Earliest and latest date/time per column, normalized and as written.

    Among cells sharing the extreme time, the smallest raw value is reported.
    """
    dates = filter_by_cell_type(typed, DATETIME).withColumn("secs", epoch_seconds(F.col("ts")))
    agg = (dates.groupBy(*KEY)
           .agg(F.sum("n").cast("bigint").alias("count"),
                F.min(F.struct("secs", "ts", "value")).alias("lo"),
                F.min(F.struct((-F.col("secs")).alias("neg"), "ts", "value")).alias("hi")))
    return agg.select(*KEY, "count",
                      format_datetime(F.col("lo.ts")).alias("min_value"),
                      format_datetime(F.col("hi.ts")).alias("max_value"),
                      F.col("lo.value").alias("min_raw"), F.col("hi.value").alias("max_raw"))


def normalize_dates(typed: DataFrame) -> DataFrame:
    """Each distinct trimmed date/time value with its normalized rendering."""
    return (filter_by_cell_type(typed, DATETIME)
            .select(F.col("t").alias("raw_value"), format_datetime(F.col("ts")).alias("normalized"))
            .distinct())


def text_length_stats(typed: DataFrame) -> DataFrame:
    """Text cells per column and their mean untrimmed length in code points."""
    return (filter_by_cell_type(typed, TEXT)
            .groupBy(*KEY)
            .agg(F.sum("n").cast("bigint").alias("count"),
                 (F.sum(F.col("n") * F.length("value")) / F.sum("n")).alias("average_length")))


def _extremes(texts: DataFrame, sides: dict, k: int) -> DataFrame:
    """Top ``k`` cells (duplicates kept) per column for each ordering in ``sides``.

    The ``k`` best distinct values are chosen with a group-limited window, each
    is repeated ``least(n, k)`` times and the first ``k`` are kept — so at most
    ``k * k`` short rows per column are ever collected.
    """
    parts = []
    for side, order in sides.items():
        w = Window.partitionBy(*KEY).orderBy(*order)
        best = (texts.withColumn("r", F.row_number().over(w)).where(F.col("r") <= k)
                .groupBy(*KEY)
                .agg(F.sort_array(F.collect_list(F.struct("r", "value", "n"))).alias("best")))
        repeated = F.slice(F.flatten(F.transform(
            "best", lambda b: F.array_repeat(b["value"], F.least(b["n"], F.lit(k)).cast("int")))), 1, k)
        parts.append(best.select(*KEY, F.lit(side).alias("side"),
                                 F.posexplode(repeated).alias("pos", "value")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*KEY, "side", (F.col("pos") + 1).cast("int").alias("rank"), "value")


def shortest_longest_text(typed: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` shortest and ``k`` longest text cells, ties by value."""
    texts = filter_by_cell_type(typed, TEXT).withColumn("len", F.length("value"))
    return _extremes(texts, {
        "shortest": [F.asc("len"), F.asc("value")],
        "longest": [F.desc("len"), F.asc("value")],
    }, k)


def alphabetical_text_extremes(typed: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` and last ``k`` text cells in code-point order."""
    texts = filter_by_cell_type(typed, TEXT)
    return _extremes(texts, {"first": [F.asc("value")], "last": [F.desc("value")]}, k)


def dominant_types(typed: DataFrame) -> DataFrame:
    """Per column with non-empty cells: dominant type, its count, all types."""
    counts = type_counts(typed)
    return (counts.groupBy(*KEY)
            .agg(F.min(F.struct((-F.col("count")).alias("neg"),
                                type_rank(F.col("cell_type")).alias("rank"),
                                "cell_type", "count")).alias("best"),
                 F.sum("count").alias("n_non_empty"),
                 F.count(F.lit(1)).cast("int").alias("n_types"))
            .select(*KEY, F.col("best.cell_type").alias("dominant_type"),
                    F.col("best.count").alias("dominant_count"), "n_non_empty", "n_types"))


def column_type_summary(typed: DataFrame, columns: DataFrame) -> DataFrame:
    """Dominant cell type, its share of non-empty cells and number of types."""
    dom = dominant_types(typed)
    out = header_columns(columns).join(dom.drop("column_name"), ["dataset_id", "column_index"], "left")
    return out.select(*KEY, "dominant_type",
                      (F.col("dominant_count") / F.col("n_non_empty")).alias("dominant_share"),
                      F.coalesce("n_types", F.lit(0)).cast("int").alias("n_types"))


# Slots that pairs of a column and a type are hashed to: as many rows are broadcast at most, however many columns there are.
TYPE_SLOTS = 1 << 20


def nonconforming_values(typed: DataFrame) -> DataFrame:
    """Values whose type is neither empty nor their column's dominant type.

    Most values conform and are left out before the values are shuffled to their
    column's type: the types that would be nonconforming are marked in a table of
    fixed size, and values without a mark are dropped.  The join then drops those
    that share a mark by chance.
    """
    mixed = dominant_types(typed).where(F.col("n_types") > 1).select(*KEY, "dominant_type")
    others = F.array_except(F.array(*[F.lit(t) for t in TYPE_ORDER]), F.array("dominant_type"))
    slot = F.pmod(F.xxhash64("dataset_id", "column_index", "cell_type"), F.lit(TYPE_SLOTS)).alias("slot")
    marks = mixed.select("dataset_id", "column_index", F.explode(others).alias("cell_type")).select(slot).distinct()
    marked = (typed.where(F.when(F.col("n") > 0, F.col("cell_type")) != EMPTY)
              .select(*KEY, "value", "n", "cell_type", slot).join(F.broadcast(marks), "slot", "left_semi"))
    return (marked.join(mixed, KEY)
            .where(F.col("cell_type") != F.col("dominant_type"))
            .select(*KEY, "value", "n", "cell_type", "dominant_type"))


# Storage types a schema-inferring reader would choose, in widening order.
_INT_RE = r"^[+-]?[0-9]+\z"
_DOUBLE_RE = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)\z"
_TS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\z"


def infer_column_types(freq: DataFrame, columns: DataFrame) -> DataFrame:
    """One storage type per column: int, bigint, double, timestamp or string.

    The first type that every non-NULL, non-empty value fits wins; values are
    not trimmed.  Works on distinct values, one aggregate per column.
    """
    v = F.col("value")
    as_long = F.when(v.rlike(_INT_RE), v.try_cast("bigint"))
    fits_int = v.rlike(_INT_RE) & as_long.isNotNull() & as_long.between(-2147483648, 2147483647)
    fits_bigint = v.rlike(_INT_RE) & as_long.isNotNull()
    # parse only number-shaped text: a failed cast costs an exception per value
    as_double = F.when(v.rlike(_DOUBLE_RE), v.try_cast("double"))
    fits_double = v.rlike(_DOUBLE_RE) & (
        v.rlike(r"^[+-]?(NaN|Infinity)\z") | (as_double.isNotNull() & (F.abs(as_double) < float("inf"))))
    # the cast accepts exactly these shapes once the regex has checked them,
    # and validates the calendar and clock
    stamp = F.when(v.rlike(_TS_RE), v.try_cast("timestamp_ntz"))
    fits_ts = stamp.isNotNull()

    def all_fit(cond):
        return F.min(F.when(cond, 1).otherwise(0))

    present = freq.where(v.isNotNull() & (v != ""))
    agg = (present.groupBy("dataset_id", "column_index")
           .agg(all_fit(fits_int).alias("i"), all_fit(fits_bigint).alias("b"),
                all_fit(fits_double).alias("d"), all_fit(fits_ts).alias("t")))
    inferred = (F.when(F.col("i") == 1, "int").when(F.col("b") == 1, "bigint")
                .when(F.col("d") == 1, "double").when(F.col("t") == 1, "timestamp")
                .otherwise("string"))
    return (header_columns(columns).join(agg, ["dataset_id", "column_index"], "left")
            .select(*KEY, inferred.alias("inferred_type")))


DATA_TYPE_STRUCT = ("struct<type:string,count:bigint,min_value:string,max_value:string,mean:double,"
                    "stddev:double,shortest_values:array<string>,longest_values:array<string>,"
                    "average_length:double>")


def _type_entry(df: DataFrame, type_name: str, **cols) -> DataFrame:
    fields = {"min_value": F.lit(None).cast("string"), "max_value": F.lit(None).cast("string"),
              "mean": F.lit(None).cast("double"), "stddev": F.lit(None).cast("double"),
              "shortest_values": F.lit(None).cast("array<string>"),
              "longest_values": F.lit(None).cast("array<string>"),
              "average_length": F.lit(None).cast("double")}
    fields.update(cols)
    entry = F.struct(F.lit(type_name).alias("type"), F.col("count").cast("bigint").alias("count"),
                     *[c.alias(name) for name, c in fields.items()])
    return df.select(*KEY, type_rank(F.lit(type_name)).alias("rank"), entry.alias("entry"))


def column_profiles(typed: DataFrame, columns: DataFrame, k: int = 5) -> DataFrame:
    """The full profile of every header column: completeness, distinct
    count, top values and one statistics entry per cell type present.

    ``typed`` is read by several aggregates; pass a materialized relation.
    """
    basic = (typed.groupBy("dataset_id", "column_index")
             .agg(F.sum("n").alias("n_rows"),
                  F.sum(F.when(F.col("cell_type") == EMPTY, F.col("n")).otherwise(0)).alias("n_empty"),
                  F.count(F.lit(1)).alias("n_distinct")))
    top = (frequent_values(typed.select(*KEY, "value", "n"), k)
           .groupBy("dataset_id", "column_index")
           .agg(F.sort_array(F.collect_list(F.struct("rank", "value"))).alias("top")))
    ints = integer_stats(typed)
    reals = real_stats(typed)
    dates = datetime_ranges(typed)
    texts = text_length_stats(typed)
    extremes = (shortest_longest_text(typed)
                .groupBy(*KEY)
                .agg(F.sort_array(F.collect_list(F.struct("side", "rank", "value"))).alias("x")))
    text_entries = texts.join(extremes, KEY, "left")
    side = lambda name: F.transform(F.filter("x", lambda e: e["side"] == name), lambda e: e["value"])
    entries = (_type_entry(ints, INTEGER, min_value=F.col("min_value").cast("string"),
                           max_value=F.col("max_value").cast("string"), mean=F.col("mean"),
                           stddev=F.col("stddev"))
               .unionByName(_type_entry(reals, REAL, min_value=F.col("min_value").cast("string"),
                                        max_value=F.col("max_value").cast("string"),
                                        mean=F.col("mean"), stddev=F.col("stddev")))
               .unionByName(_type_entry(dates, DATETIME, min_value=F.col("min_value"),
                                        max_value=F.col("max_value")))
               .unionByName(_type_entry(text_entries, TEXT, shortest_values=side("shortest"),
                                        longest_values=side("longest"),
                                        average_length=F.col("average_length"))))
    per_type = (entries.groupBy("dataset_id", "column_index")
                .agg(F.sort_array(F.collect_list(F.struct("rank", "entry"))).alias("types")))
    out = (columns.select(*KEY)
           .join(basic, ["dataset_id", "column_index"], "left")
           .join(top, ["dataset_id", "column_index"], "left")
           .join(per_type, ["dataset_id", "column_index"], "left"))
    n_rows = F.coalesce("n_rows", F.lit(0)).cast("bigint")
    n_empty = F.coalesce("n_empty", F.lit(0)).cast("bigint")
    return out.select(
        *KEY,
        (n_rows - n_empty).alias("number_non_empty_cells"), n_empty.alias("number_empty_cells"),
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("number_distinct_values"),
        F.coalesce(F.transform("top", lambda t: t["value"]), F.array().cast("array<string>"))
        .alias("frequent_values"),
        F.coalesce(F.transform("types", lambda t: t["entry"]), F.array().cast(f"array<{DATA_TYPE_STRUCT}>"))
        .alias("data_types"))


def dataset_profiles(profiles: DataFrame) -> DataFrame:
    """One nested document per dataset: its column profiles in header order.
    A dataset's list is bounded by its header width."""
    col = F.struct("column_index", "column_name", "number_non_empty_cells", "number_empty_cells",
                   "number_distinct_values", "frequent_values", "data_types")
    return (profiles.groupBy("dataset_id")
            .agg(F.sort_array(F.collect_list(col)).alias("c"))
            .select(F.col("dataset_id").alias("dataset_name"),
                    F.transform("c", lambda x: x.dropFields("column_index")).alias("columns")))


# Position under which each row is counted once, beside its fields.
ROW_MARK = -1


def positional_fields(rows: DataFrame, *kept: Column) -> DataFrame:
    """``(dataset_id, column_index, value)``, then ``kept``: every field by position, and for
    each row one mark at ``ROW_MARK`` whose value is the row's field count.

    The marks let one scan and one aggregate count rows and fields together.
    """
    fields = F.coalesce("fields", F.array().cast("array<string>"))
    marked = F.concat(F.array(F.size(fields).cast("string")), fields)
    exploded = rows.select("dataset_id", *kept, F.posexplode(marked).alias("place", "value"))
    return exploded.select("dataset_id", (F.col("place") + ROW_MARK).alias("column_index"), "value",
                           *exploded.columns[1:-2])


def split_marks(counted: DataFrame, kept: Column) -> tuple[DataFrame, DataFrame]:
    """(rows of fields, rows of marks) of an aggregate over ``positional_fields``.

    ``kept`` is always true and reads every aggregated column: so neither the
    test nor column pruning moves below the aggregate, and both parts share it.
    """
    position = F.when(kept, F.col("column_index"))
    return counted.where(position > ROW_MARK), counted.where(position == ROW_MARK)


def value_frequencies_from_rows(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """``freq`` computed from rows without first joining every row to its
    header.

    A row only learns how wide its header is: the fields it lacks become NULLs,
    and rows of datasets without a header are dropped.  Fields are exploded by
    position and counted per (dataset, position, value) with map-side partial
    aggregation; header names are attached to the aggregated rows, which also
    drops fields beyond the header.  So the rows are read once, and their
    counts are shuffled and read once.
    """
    widths = columns.groupBy("dataset_id").agg((F.max("column_index") + 1).alias("width"))
    fields = F.coalesce("fields", F.array().cast("array<string>"))
    lacking = F.array_repeat(F.lit(None).cast("string"), F.col("width") - F.size(fields))
    counted = (join_on_heavy_key(rows.select("dataset_id", "fields"), widths, "dataset_id")
               .select("dataset_id", F.posexplode(F.concat(fields, lacking)).alias("column_index", "value"))
               .groupBy("dataset_id", "column_index", "value").agg(F.count(F.lit(1)).alias("n")))
    return counted.join(columns.select(*KEY), ["dataset_id", "column_index"]).select(*KEY, "value", "n")


def column_completeness_from_rows(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Rows, blank cells and other cells of every header column, counted by
    position before the header names are attached (see
    ``value_frequencies_from_rows``).  Cells that no field fills are blank."""
    counted = (positional_fields(rows).groupBy("dataset_id", "column_index")
               .agg(F.count(F.lit(1)).alias("seen"),
                    F.sum(F.when(is_blank(F.col("value")), 1).otherwise(0)).alias("blank")))
    fields, marks = split_marks(counted, F.col("seen") >= F.col("blank"))
    out = (columns.select(*KEY)
           .join(marks.select("dataset_id", F.col("seen").alias("rows")), "dataset_id", "left")
           .join(fields, ["dataset_id", "column_index"], "left"))
    n_rows = F.coalesce("rows", F.lit(0)).cast("bigint")
    n_filled = (F.coalesce("seen", F.lit(0)) - F.coalesce("blank", F.lit(0))).cast("bigint")
    return out.select(*KEY, n_rows.alias("n_rows"), (n_rows - n_filled).alias("n_empty"),
                      n_filled.alias("n_non_empty"))
