"""Helpers for operators that read whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellscope.session import new_work_path

TEXTS_AT_ONCE = 500

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# The same, with a space for every ASCII character but letters and digits.
_LOWER_ALNUM = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in _LOWER)


# The same, with a space for every ASCII white-space character only.
_LOWER_SPACED = bytes(32 if 9 <= c <= 13 else c for c in _LOWER)
_POWERS = np.multiply.accumulate(np.array([1] + [0x9E3779B97F4A7C15] * 65535, np.uint64))
_MIX = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly."""
    values = values * _MIX
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def word_hashes(text: str | None, letters_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash and the length in bytes of every word of a whole text, A-Z lower-cased.

    Words stand between ASCII white space; with ``letters_only`` they are runs of
    letters, digits and non-ASCII characters.
    """
    table = _LOWER_ALNUM if letters_only else _LOWER_SPACED
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass").translate(table), np.uint8)
    inside = np.concatenate(([False], raw != 32, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    lengths = ends - starts
    raw = raw[raw != 32].astype(np.uint64) + np.uint64(1)
    firsts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    places = np.arange(len(raw)) - np.repeat(firsts, lengths)
    powers = _POWERS[places & 0xFFFF]
    if len(raw) > 0xFFFF:
        powers = powers + (places >> 16).astype(np.uint64)
    return mix(np.add.reduceat(raw * powers, firsts) + lengths.astype(np.uint64)), lengths


def letter_words(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A-Z lower-cased, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LOWER_ALNUM).split()


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that a task holds few texts and results as Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def map_texts(docs: DataFrame, fields: str,
              start: Callable[[], Callable[[list[str | None]], Sequence[list]]],
              text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """One output row per document: the ``keep`` columns as they are, then ``fields``.

    ``start`` runs once per task and returns the function that turns a list of
    texts into one list of values per field.  Kept columns stay in Arrow, so ids
    of any type pass unchanged.
    """
    new = StructType.fromDDL(fields)
    kept = docs.select(*keep)
    schema = StructType(kept.schema.fields + new.fields)
    arrow_fields = list(to_arrow_schema(new))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values_of = start()
        for batch in slices(batches):
            values = values_of(batch.column(batch.num_columns - 1).to_pylist())
            columns = batch.columns[:-1] + [
                pa.array(v, type=f.type) for v, f in zip(values, arrow_fields, strict=True)]
            yield pa.RecordBatch.from_arrays(
                columns, names=batch.schema.names[:-1] + [f.name for f in arrow_fields])

    return docs.select(*keep, F.col(text).cast("string").alias(unused_name(kept, "text"))).mapInArrow(run, schema)


def collect_per_task(docs: DataFrame, fields: str,
                     start: Callable[[], tuple[Callable[[dict], None], Callable[[], list[tuple]]]]) -> DataFrame:
    """A few summary rows per task: ``start`` returns a function that takes in a
    batch (column name to list) and one that returns the summary rows."""
    schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        take, summary = start()
        for batch in slices(batches):
            take(batch.to_pydict())
        rows = summary()
        yield pa.RecordBatch.from_arrays(
            [pa.array([row[i] for row in rows], type=f.type) for i, f in enumerate(arrow_schema)],
            schema=arrow_schema)

    return docs.mapInArrow(run, schema)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as it takes to differ from all columns."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> tuple[DataFrame, int]:
    """``(text, label)`` of at most about ``most`` documents of either label 0 and 1, and how many ids were drawn.

    Ids are drawn by hash from ``labels`` alone, so their number is bounded and whole
    texts are read but not exchanged.  An id with several labels counts for each.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col(label).cast("int").alias("label")).distinct()
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col("label") == value, min(1.0, most / count)).otherwise(share)
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return (texts.join(F.broadcast(drawn), "doc_id").select("text", "label"),
            sum(min(most, count) for count in counts.values()))


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a relation that several later steps read to the session's shared
    folder and read it back, so a lost executor costs a re-read, not a re-run."""
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
