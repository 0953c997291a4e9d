"""Fuzzy vocabulary lookup: same Soundex code, small edit distance.

Values are paired only with terms of the same Soundex code, an equi-join, so
no value is compared with the whole vocabulary.  The vocabulary side is
deduplicated and broadcast once its size has been measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellscope.plans.graph import connected_components
from cellscope.plans.joins import broadcast_if_small
from cellscope.session import shared_dir

COLUMN = ["dataset_id", "column_name"]


def union_dictionaries(*dictionaries: DataFrame) -> DataFrame:
    """Bag union of labelled vocabularies ``(label, term)``."""
    out = dictionaries[0]
    for d in dictionaries[1:]:
        out = out.unionByName(d)
    return out


def _terms(dictionary: DataFrame) -> DataFrame:
    terms = dictionary.select("label", "term").distinct().withColumn("code", F.soundex("term"))
    return broadcast_if_small(terms)


def phonetic_candidates(values: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Each distinct non-NULL value paired with every term of equal Soundex
    code, with the case-sensitive edit distance; unmatched values keep one row
    with NULL term, label and distance."""
    vals = values.select("value").where(F.col("value").isNotNull()).distinct()
    joined = vals.withColumn("code", F.soundex("value")).join(_terms(dictionary), "code", "left")
    distance = F.when(F.col("term").isNotNull(), F.levenshtein("value", "term"))
    return joined.select("value", "term", "label", distance.cast("int").alias("distance"))


def nearest_terms(values: DataFrame, dictionary: DataFrame, max_distance: int = 3) -> DataFrame:
    """Per distinct value, the closest same-sounding term within
    ``max_distance``; ties to the smallest label, then the smallest term."""
    vals = values.select("value").where(F.col("value").isNotNull()).distinct()
    joined = vals.withColumn("code", F.soundex("value")).join(_terms(dictionary), "code")
    # the bounded form stops early and returns -1 beyond the limit
    dist = F.levenshtein("value", "term", max_distance)
    close = joined.withColumn("distance", dist).where((F.col("distance") >= 0))
    best = close.groupBy("value").agg(F.min(F.struct("distance", "label", "term")).alias("b"))
    return best.select("value", F.col("b.term").alias("term"), F.col("b.label").alias("label"),
                       F.col("b.distance").cast("int").alias("distance"))


def column_values(freq: DataFrame) -> DataFrame:
    """``(id, dataset_id, column_name, value, n)``: each distinct value of a named column with
    its summed count and a number, written once."""
    shared_dir(freq.sparkSession)
    return (freq.dropna(subset=[*COLUMN, "value"]).groupBy(*COLUMN, "value")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
            .select(F.monotonically_increasing_id().alias("id"), *COLUMN, "value", "n").checkpoint())


def spelling_variant_edges(values: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` between the numbers of ``column_values`` that link all values of
    one column that have the same Soundex code and are one edit apart.

    Values meet under what is left of them without one character, as a 128-bit
    hash.  Those that lack the same position differ in that character only: each is
    linked to the one before it.  A whole value found there is one character shorter
    than the others, and each is linked to it.  No step pairs all values of a column
    or of a Soundex code, and only hashes and numbers are exchanged.
    """
    code = [*COLUMN, F.soundex("value")]
    # position 0 removes nothing
    places = values.select("id", "value", F.xxhash64(*code).alias("c1"), F.xxhash64(F.lit("second"), *code).alias("c2"),
                           F.explode(F.sequence(F.lit(0), F.length("value"))).alias("pos"))
    rest = F.when(F.col("pos") == 0, F.col("value")).otherwise(
        F.expr("concat(substring(value, 1, pos - 1), substring(value, pos + 1))"))
    keyed = places.select("id", "pos", F.xxhash64("c1", rest).alias("k1"), F.xxhash64("c2", rest).alias("k2"))
    met = Window.partitionBy("k1", "k2").orderBy("pos", "id")
    before, first = F.lag(F.struct("pos", "id")).over(met), F.first(F.struct("pos", "id")).over(met)
    links = keyed.select("id", "pos", before.alias("before"), first.alias("first")).where(F.col("before").isNotNull())
    return links.select("id", F.explode(F.array(
        F.when(F.col("before.pos") == F.col("pos"), F.col("before.id")),
        F.when(F.col("first.pos") == 0, F.col("first.id")))).alias("b")).where(
            F.col("b") != F.col("id")).select(F.col("id").alias("a"), "b")


def fuzzy_value_clusters(freq: DataFrame) -> DataFrame:
    """Clusters of spelling variants per column with their canonical value.

    ``canonical`` is the member with the largest summed count (ties to the
    smallest value); only clusters of two or more values are returned.  A value
    whose count is unreadable (NULL) takes part with count 0.
    """
    values = column_values(freq)
    comps = connected_components(spelling_variant_edges(values), "a", "b")
    members = values.join(comps.withColumnRenamed("vertex", "id"), "id").drop("id").checkpoint()
    summary = members.groupBy("component").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), "value")).alias("best"),
        F.count(F.lit(1)).alias("cluster_size"), F.sum("n").cast("bigint").alias("cluster_n"))
    return (members.join(summary, "component")
            .select(*COLUMN, "value", F.col("best.value").alias("canonical"), "cluster_size", "cluster_n"))
