"""Cell typing: every cell of a column is empty, an integer, a real number,
a date/time or text, decided by the first test that passes.

The tests are written as Spark SQL expressions: regular expressions for
shapes, ``try_cast`` for values.  Dates are rewritten into ISO text and cast
to ``timestamp_ntz``, which validates the calendar and never depends on the
session time zone.  Operators apply typing to distinct values (the frequency
relation), so each value is parsed once however often it occurs, and the
work is staged as columns (trimmed text, its double value, its timestamp) so
no step is repeated inside the type decision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.functions.text import WHITESPACE

EMPTY = "empty"
INTEGER = "INTEGER (LONG)"
REAL = "REAL"
DATETIME = "DATE/TIME"
TEXT = "TEXT"

# Order used to break ties between equally common types of one column.
TYPE_ORDER = [INTEGER, REAL, DATETIME, TEXT]

INTEGER_RE = r"^[+-]?[0-9]+\z"
REAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# English month names with their numbers; matched in any case, in full or by
# their first three letters.
MONTHS = [
    ("january", 1), ("february", 2), ("march", 3), ("april", 4), ("may", 5), ("june", 6),
    ("july", 7), ("august", 8), ("september", 9), ("october", 10), ("november", 11),
    ("december", 12),
]


def sql_string(text: str) -> str:
    """A Spark SQL string literal holding ``text`` unchanged."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


_MONTH_MAP = "map(" + ", ".join(
    f"'{key}', '{number}'" for name, number in MONTHS for key in dict.fromkeys((name, name[:3]))) + ")"

_DAY = "[0-9]{1,2}"
_HOUR_12 = "try_cast(regexp_extract({t}, ' ([0-9]+):', 1) AS int)"

# Accepted date/time layouts of a trimmed value ``{t}``: the whole-value
# shape and the rewrite of the value into ISO text.
DATE_LAYOUTS = [
    # yyyy-MM-dd
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "{t}"),
    # yyyy-MM-dd, space or T, HH:mm:ss, optional fraction and zone offset (dropped)
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z",
     "concat(substr({t}, 1, 10), ' ', substr({t}, 12, 8))"),
    # M/d/yyyy
    (rf"^{_DAY}/{_DAY}/[0-9]{{4}}\z",
     "regexp_replace({t}, " + sql_string(r"^([0-9]+)/([0-9]+)/([0-9]+)\z") + ", '$3-$1-$2')"),
    # M/d/yyyy H:mm:ss, 24-hour clock
    (rf"^{_DAY}/{_DAY}/[0-9]{{4}} {_DAY}:[0-9]{{2}}:[0-9]{{2}}\z",
     "regexp_replace({t}, " + sql_string(r"^([0-9]+)/([0-9]+)/([0-9]+) (.*)\z") + ", '$3-$1-$2 $4')"),
    # M/d/yyyy h:mm:ss AM or PM; 12 AM is hour 0
    (rf"^{_DAY}/{_DAY}/[0-9]{{4}} {_DAY}:[0-9]{{2}}:[0-9]{{2}} [AaPp][Mm]\z",
     "CASE WHEN " + _HOUR_12 + " BETWEEN 1 AND 12 THEN replace(regexp_replace({t}, "
     + sql_string(r"^([0-9]+)/([0-9]+)/([0-9]+) [0-9]+:([0-9]+):([0-9]+) .*\z")
     + ", '$3-$1-$2 HH:$4:$5'), 'HH', cast(" + _HOUR_12
     + " % 12 + CASE WHEN upper(substr({t}, -2)) = 'PM' THEN 12 ELSE 0 END AS string)) END"),
    # yyyy/M/d
    (rf"^[0-9]{{4}}/{_DAY}/{_DAY}\z", "replace({t}, '/', '-')"),
    # d-MMM-yyyy
    (rf"^{_DAY}-[A-Za-z]{{3}}-[0-9]{{4}}\z",
     "concat(substr({t}, -4), '-', try_element_at(" + _MONTH_MAP
     + ", lower(regexp_extract({t}, '-([A-Za-z]+)-', 1))), '-', regexp_extract({t}, '^([0-9]+)', 1))"),
    # MMM d, yyyy or MMMM d, yyyy
    (rf"^[A-Za-z]+ {_DAY}, [0-9]{{4}}\z",
     "concat(substr({t}, -4), '-', try_element_at(" + _MONTH_MAP
     + ", lower(regexp_extract({t}, '^([A-Za-z]+)', 1))), '-', regexp_extract({t}, ' ([0-9]+),', 1))"),
]


def trim_sql(v: str) -> str:
    """SQL that strips spaces, tabs, CR and LF at both ends of ``v``."""
    return f"btrim({v}, " + sql_string(WHITESPACE) + ")"


def datetime_sql(t: str) -> str:
    """SQL for the wall-clock ``timestamp_ntz`` of trimmed text ``t``: NULL
    unless it is a valid calendar date in one of the accepted layouts.
    Fractions of a second and zone offsets are dropped without shifting the
    clock; a date alone is midnight."""
    branches = " ".join(
        f"WHEN {t} RLIKE {sql_string(shape)} THEN try_cast({rewrite.format(t=t)} AS timestamp_ntz)"
        for shape, rewrite in DATE_LAYOUTS)
    return f"CASE {branches} END"


def _finite_sql(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT isnan({x}) AND abs({x}) < double('inf'))"


def number_sql(t: str) -> str:
    """SQL for the double of trimmed text ``t`` that is an integer or a real number, else NULL."""
    x = f"CASE WHEN {t} RLIKE {sql_string(REAL_RE)} THEN try_cast({t} AS double) END"
    return f"CASE WHEN {_finite_sql(f'({x})')} THEN {x} END"


def type_sql(value: str, t: str, x: str, ts: str) -> str:
    """SQL for the cell type from the value, its trimmed text, double and time."""
    return (f"CASE WHEN {value} IS NULL OR {t} = '' THEN '{EMPTY}' "
            f"WHEN {t} RLIKE {sql_string(INTEGER_RE)} AND {_finite_sql(x)} THEN '{INTEGER}' "
            f"WHEN {t} RLIKE {sql_string(REAL_RE)} AND {_finite_sql(x)} THEN '{REAL}' "
            f"WHEN {ts} IS NOT NULL THEN '{DATETIME}' ELSE '{TEXT}' END")


def with_cell_types(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``t`` (trimmed), ``x`` (double), ``ts`` (wall-clock time) and
    ``cell_type`` to a relation with a string column ``value``."""
    v = f"`{value}`"
    staged = df.withColumn("t", F.expr(trim_sql(v)))
    # parse only number-shaped text: a failed cast costs an exception per value
    staged = staged.withColumn("x", F.expr(f"CASE WHEN t RLIKE {sql_string(REAL_RE)} THEN try_cast(t AS double) END"))
    staged = staged.withColumn("ts", F.expr(datetime_sql("t")))
    return staged.withColumn("cell_type", F.expr(type_sql(v, "t", "x", "ts")))


def normalize_datetime(df: DataFrame, column: str, out: str = "normalized") -> DataFrame:
    """Add ``out``: the value of ``column`` (trimmed) rendered as
    ``yyyy-MM-dd HH:mm:ss`` when it is a date in an accepted layout, else NULL."""
    trimmed = trim_sql(f"`{column}`")
    return df.withColumn(out, F.date_format(F.expr(datetime_sql(f"({trimmed})")), "yyyy-MM-dd HH:mm:ss"))


def format_datetime(ts: Column) -> Column:
    """Render a wall-clock timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a wall-clock timestamp, zone free."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    return (days * 86400 + F.hour(ts).cast("bigint") * 3600
            + F.minute(ts).cast("bigint") * 60 + F.second(ts).cast("bigint"))


def type_rank(cell_type_col: Column) -> Column:
    """Position of a non-empty type in the tie-breaking order."""
    expr = F.lit(None).cast("int")
    for pos, name in reversed(list(enumerate(TYPE_ORDER))):
        expr = F.when(cell_type_col == name, F.lit(pos)).otherwise(expr)
    return expr
