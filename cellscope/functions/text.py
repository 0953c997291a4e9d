"""String expressions shared by the profiling and labelling operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace that makes a cell blank: space, tab, carriage return, line feed.
# Other Unicode spaces are data.
WHITESPACE = " \t\r\n"


def trim_ws(col: Column) -> Column:
    """Strip spaces, tabs, CR and LF at both ends (``trim`` leaves tabs)."""
    return F.btrim(col, F.lit(WHITESPACE))


def is_blank(col: Column) -> Column:
    """True for NULL and for strings made only of spaces, tabs, CR and LF."""
    return col.isNull() | (trim_ws(col) == "")


def trim_spaces_tabs_cr(col: Column) -> Column:
    """Strip spaces, tabs and carriage returns, as manifest ids need."""
    return F.btrim(col, F.lit(" \t\r"))


def clean_category(col: Column) -> Column:
    """Trimmed, upper-cased category text (complaint types, boroughs)."""
    return F.upper(trim_ws(col))


def char_ngrams(col: Column, lo: int = 3, hi: int = 7) -> Column:
    """Array of the character n-grams of a text, lo <= n <= hi.

    The text is lower-cased and split on whitespace; each non-empty word is
    padded with one space on either side and every substring of each length
    from ``lo`` to ``min(hi, len)`` is emitted.  Evaluated in the JVM.
    """
    words = F.filter(F.split(F.lower(col), r"\s+"), lambda w: F.length(w) > 0)
    padded = F.transform(words, lambda w: F.concat(F.lit(" "), w, F.lit(" ")))

    def grams_of(word: Column) -> Column:
        length = F.length(word)
        sizes = F.sequence(F.lit(lo), F.least(F.lit(hi), length))
        per_size = F.transform(
            sizes,
            lambda k: F.transform(
                F.sequence(F.lit(1), length - k + 1),
                lambda start: F.substring(word, start, k),
            ),
        )
        # sequence(lo, x) counts down when x < lo; words of length < lo have no grams
        return F.when(length >= lo, F.flatten(per_size)).otherwise(F.array().cast("array<string>"))

    return F.flatten(F.transform(padded, grams_of))


def ngram_rows(df, text: str, keep: list[str], lo: int = 3, hi: int = 7):
    """One row per character n-gram occurrence of ``text`` (same rules as
    ``char_ngrams``), carrying the ``keep`` columns.

    Built from three explodes — words, gram lengths, start positions — so
    the work stays in generated code rather than interpreted lambdas.
    """
    words = (df.select(*keep, F.explode(F.split(F.lower(F.col(text)), r"\s+")).alias("w"))
             .where(F.length("w") > 0)
             .select(*keep, F.concat(F.lit(" "), F.col("w"), F.lit(" ")).alias("p"))
             .where(F.length("p") >= lo))
    sized = words.select(*keep, "p", F.explode(F.sequence(F.lit(lo), F.least(F.lit(hi), F.length("p")))).alias("k"))
    starts = sized.select(*keep, "p", "k", F.explode(F.sequence(F.lit(1), F.length("p") - F.col("k") + 1)).alias("s"))
    return starts.select(*keep, F.expr("substring(p, s, k)").alias("gram"))
