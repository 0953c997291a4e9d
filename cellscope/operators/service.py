"""Service-request analysis: response times, upserts and quality checks.

Times are parsed from trimmed text with a fixed pattern as wall-clock values;
text that does not wholly fit gives NULL rather than an error.  The current
state of each request is the export row with the latest load time, found
with one grouped ``max`` of a struct (partially aggregated) rather than a window that
would gather all versions of a hot request in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.functions.cell_types import epoch_seconds
from cellscope.functions.text import clean_category, trim_ws

TIME_FORMAT = "MM/dd/yyyy HH:mm:ss"
# The export's own layout: its shape and its rewrite into ISO text.
_EXPORT_SHAPE = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2}:[0-9]{2})\z"
_EXPORT_TO_ISO = "$3-$1-$2 $4"
ZIP_RE = r"^[0-9]{5}(-[0-9]{4})?\z"


def parse_time(text: Column, fmt: str = TIME_FORMAT) -> Column:
    """Wall-clock timestamp of trimmed text in ``fmt``; NULL unless it fits wholly.

    The export layout is rewritten into ISO text and cast to
    ``timestamp_ntz``: calendar and clock are validated and the session time
    zone plays no part.  Other layouts go through ``try_to_timestamp``.
    """
    t = trim_ws(text)
    if fmt == TIME_FORMAT:
        iso = F.regexp_replace(t, _EXPORT_SHAPE, _EXPORT_TO_ISO)
        return F.when(t.rlike(_EXPORT_SHAPE), iso.try_cast("timestamp_ntz"))
    return F.try_to_timestamp(t, F.lit(fmt)).cast("timestamp_ntz")


def hours_between(start: Column, end: Column) -> Column:
    """(end - start) in whole seconds over 3600.0; negative values stay."""
    return (epoch_seconds(end) - epoch_seconds(start)) / F.lit(3600.0)


def response_hours(requests: DataFrame, start: str = "created_date", end: str = "closed_date",
                   fmt: str = TIME_FORMAT) -> DataFrame:
    """Add ``hours`` from opening to closing of each row."""
    return requests.withColumn("hours", hours_between(parse_time(F.col(start), fmt), parse_time(F.col(end), fmt)))


def mean_response_by_group(requests: DataFrame, *keys: str) -> DataFrame:
    """Mean of non-NULL hours per group; a NULL key is a group."""
    return requests.groupBy(*keys).agg(F.avg("hours").alias("mean_hours"))


def count_requests(requests: DataFrame, condition: Column, by: tuple = ()) -> DataFrame:
    """Rows meeting ``condition``, optionally per group."""
    filtered = requests.where(condition)
    return filtered.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))


def latest_versions(requests: DataFrame, key: str = "request_id", order: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the row with the largest ``order`` (upsert result).

    Rows tied on ``order`` are normally identical repeats; if they differ, the
    greatest row in column order wins, so the result never depends on the
    order in which rows arrive.
    """
    cols = [order] + [c for c in requests.columns if c not in (key, order)]
    latest = requests.groupBy(key).agg(F.max(F.struct(*cols)).alias("r"))
    return latest.select(key, *[F.col(f"r.{c}").alias(c) for c in requests.columns if c != key])


def merge_versions(current: DataFrame, incoming: DataFrame, key: str = "request_id",
                   order: str = "loaded_at") -> DataFrame:
    """Merge a batch into the current table; the later ``order`` wins and
    older or repeated rows leave the stored row unchanged."""
    return latest_versions(current.unionByName(incoming), key, order)


def is_open(closed: Column) -> Column:
    return closed.isNull() | (trim_ws(closed) == "")


def mean_response_by_type_borough(current: DataFrame) -> DataFrame:
    timed = response_hours(current)
    return (timed.groupBy(clean_category(F.col("complaint_type")).alias("complaint_type"),
                          clean_category(F.col("borough")).alias("borough"))
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.count("hours").alias("n_timed"),
                 F.avg("hours").alias("mean_hours"),
                 F.sum(F.when(F.col("hours") < 0, 1).otherwise(0)).cast("bigint").alias("n_negative")))


def negative_response_counts(current: DataFrame) -> DataFrame:
    created = parse_time(F.col("created_date"))
    closed = parse_time(F.col("closed_date"))
    open_ = is_open(F.col("closed_date"))
    unreadable = created.isNull() | (~open_ & closed.isNull())
    hours = hours_between(created, closed)
    return (current.groupBy("agency")
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.sum(F.when(hours < 0, 1).otherwise(0)).cast("bigint").alias("n_negative"),
                 F.sum(F.when(unreadable, 1).otherwise(0)).cast("bigint").alias("n_unreadable"),
                 F.sum(F.when(open_, 1).otherwise(0)).cast("bigint").alias("n_open")))


def invalid_zip_requests(current: DataFrame) -> DataFrame:
    z = trim_ws(F.col("incident_zip"))
    missing = F.col("incident_zip").isNull() | (z == "")
    return (current.groupBy(clean_category(F.col("borough")).alias("borough"))
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.sum(F.when(missing, 1).otherwise(0)).cast("bigint").alias("n_missing"),
                 F.sum(F.when(~missing & ~z.rlike(ZIP_RE), 1).otherwise(0)).cast("bigint").alias("n_invalid")))


def monthly_request_counts(current: DataFrame) -> DataFrame:
    opened = parse_time(F.col("created_date"))
    return (current.where(opened.isNotNull())
            .groupBy(F.date_format(opened, "yyyy-MM").alias("month"),
                     clean_category(F.col("complaint_type")).alias("complaint_type"))
            .agg(F.count(F.lit(1)).alias("n")))


def open_requests_by_borough(current: DataFrame) -> DataFrame:
    return (current.where(is_open(F.col("closed_date")))
            .groupBy(clean_category(F.col("borough")).alias("borough"))
            .agg(F.count(F.lit(1)).alias("n_open")))


def daily_open_backlog(current: DataFrame) -> DataFrame:
    """Requests open at the end of each day, per borough.

    An opening adds one on its day and a closing takes one off; a request closed on
    its opening day or before never counts.  Requests with an unreadable time are left
    out.  All boroughs have every day from the first to the last opening.  The running
    sum is taken over one row per borough and day, however many requests there are.
    """
    opened, closed = (parse_time(F.col(c)).cast("date") for c in ("created_date", "closed_date"))
    times = (current.select(clean_category(F.col("borough")).alias("borough"), opened.alias("opened"),
                            closed.alias("closed"), is_open(F.col("closed_date")).alias("still_open"))
             .where(F.col("opened").isNotNull() & (F.col("still_open") | F.col("closed").isNotNull()))
             .groupBy("borough", "opened", "closed").agg(F.count(F.lit(1)).alias("n")))
    first, last = times.agg(F.min("opened"), F.max("opened")).first()
    counts = F.col("closed").isNull() | (F.col("closed") > F.col("opened"))
    moves = times.where(counts).select("borough", F.inline(F.array(
        F.struct(F.col("opened").alias("day"), F.col("n").alias("change")),
        F.struct(F.col("closed").alias("day"), (-F.col("n")).alias("change")))))
    days = times.select("borough").distinct().select(
        "borough", F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day"),
        F.lit(0).cast("bigint").alias("change"))
    per_day = (days.unionByName(moves.where(F.col("day") <= F.lit(last).cast("date")))
               .groupBy("borough", "day").agg(F.sum("change").alias("change")))
    so_far = Window.partitionBy("borough").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select("borough", "day", F.sum("change").over(so_far).alias("n_open"))


def approx_response_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of hours per complaint type.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    merges partial summaries, so no group is gathered whole.
    """
    timed = response_hours(current).where(F.col("hours").isNotNull())
    return (timed.groupBy(clean_category(F.col("complaint_type")).alias("complaint_type"))
            .agg(F.count(F.lit(1)).alias("n_timed"),
                 F.percentile_approx("hours", [0.5, 0.9], accuracy).alias("q"))
            .select("complaint_type", "n_timed", F.col("q")[0].alias("p50_hours"),
                    F.col("q")[1].alias("p90_hours")))
