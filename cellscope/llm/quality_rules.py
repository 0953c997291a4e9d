"""Quality rules: fixed text rules, then robust multivariate outliers.

Each document becomes a vector of four transformed text statistics.  For every
language and source, the location and spread of ordinary documents come from a
minimum-covariance-determinant estimate: starting from the half of the group
nearest to its medians, mean and covariance are computed, the half nearest to
them is chosen again, and so on while the determinant falls.  Documents whose
Mahalanobis distance from that core is too large are rejected.

Everything is DataFrame functions.  Halves are cut at mergeable quantiles and
means and covariances are grouped sums, so a source that holds most documents
is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.llm.texts import stage
from cellscope.plans.joins import broadcast_if_small
from cellscope.session import shared_dir

WINDOW = 5
DIMENSIONS = 4
# Squared distance that one in 100,000 four-dimensional normal vectors exceeds.
CUTOFF = 28.47
# Median squared length of a four-dimensional standard normal vector.
CHI2_MEDIAN = 3.357
# Smallest spread of each statistic that counts as a difference in quality.
LEAST_SPREAD = (0.06, 0.05, 0.05, 0.08)
# Concentration goes on while any group's log determinant falls by more than this.
SETTLED = 0.01
# Groups with fewer documents are pooled: first by language, then over all.
LEAST_GROUP = 50
# Upper bound of the memory that one group's estimates take when broadcast.
GROUP_BYTES = 512
# Average words added to each text before taking shares, so short texts are not
# rejected for the noise of a few words.
PRIOR_WORDS, PRIOR_WORD_CHARS, PRIOR_CAPITALS = 50, 6.0, 0.03


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and use it several times in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Words that lie in a five-word window found at least twice in the text."""
    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))

        def starts(rows: Column) -> Column:
            def twice(row: Column, i: Column) -> Column:
                return (F.coalesce(F.get(rows, i - 1)["g"] == row["g"], F.lit(False))
                        | F.coalesce(F.get(rows, i + 1)["g"] == row["g"], F.lit(False)))
            return F.sort_array(F.transform(F.filter(rows, twice), lambda row: row["i"]))

        def length(places: Column) -> Column:
            reach = F.transform(places, lambda p, i: F.least(
                F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW))))
            return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

        return let(ordered, lambda rows: let(starts(rows), length))

    def of_hashes(h: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW),
                              lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))
        return let(windows, lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), 0).otherwise(covered(g)))

    return F.when(F.size(words) < WINDOW, 0).otherwise(
        let(F.transform(words, lambda w: F.xxhash64(w)), of_hashes))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts per document.  A null text has no words; ``lang`` and ``source`` may be null."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"\S"))
    counted = docs.select(
        "doc_id", "lang", "source",
        let(F.array_remove(F.split(text, r"\s+"), ""), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).cast("long").alias("n_repeat_words"))).alias("w"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    return counted.select("doc_id", "lang", "source", "w.*", "n_symbols", "n_capitals", "n_dup_lines").withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))


def statistic_vector() -> list[Column]:
    """Word length, symbols, capitals and repetition, on scales that suit a normal core."""
    words, chars = F.col("n_words") + PRIOR_WORDS, F.col("word_chars") + PRIOR_WORDS * PRIOR_WORD_CHARS
    capitals = F.col("n_capitals") + PRIOR_WORDS * PRIOR_WORD_CHARS * PRIOR_CAPITALS
    return [F.log(chars / words), F.sqrt(F.col("n_symbols") / chars),
            F.sqrt(capitals / chars), F.sqrt(F.col("n_repeat_words") / words)]


def with_groups(stats: DataFrame) -> DataFrame:
    """Add ``group``: the language and source, or a pool where that holds too few
    documents; NULL where even all pooled documents are too few."""
    counts = stats.where(~F.col("base_failed")).groupBy("lang", "source").agg(F.count("*").alias("n"))
    small = F.when(F.col("n") < LEAST_GROUP, F.col("n"))
    pooled = (counts.withColumn("in_lang", F.sum(small).over(Window.partitionBy("lang")))
              .withColumn("level", F.when(small.isNull(), 0).when(F.col("in_lang") >= LEAST_GROUP, 1).otherwise(2)))
    rest = pooled.where("level = 2").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()["n"]
    own = F.xxhash64(F.lit(0), F.coalesce("lang", F.lit("")), F.coalesce("source", F.lit("")))
    group = (F.when(F.col("level") == 0, own)
             .when(F.col("level") == 1, F.xxhash64(F.lit(1), F.coalesce("lang", F.lit(""))))
             .when(F.lit(rest >= LEAST_GROUP), F.lit(0)))
    groups = pooled.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), group.alias("group"))
    return stats.join(groups, stats["lang"].eqNullSafe(groups["_lang"])
                      & stats["source"].eqNullSafe(groups["_source"]), "left").drop("_lang", "_source")


def cholesky(core: DataFrame) -> DataFrame:
    """Factor each group's covariance ``c_ij`` into ``l_ij`` and its log determinant."""
    for i in range(DIMENSIONS):
        for j in range(i + 1):
            rest = F.col(f"c_{j}{i}")
            for k in range(j):
                rest = rest - F.col(f"l_{i}{k}") * F.col(f"l_{j}{k}")
            core = core.withColumn(f"l_{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l_{j}{j}"))
    log_det = sum((2 * F.log(f"l_{i}{i}") for i in range(DIMENSIONS)), F.lit(0.0))
    return core.select("group", *[f"m_{i}" for i in range(DIMENSIONS)], log_det.alias("log_det"),
                       *[f"l_{i}{j}" for i in range(DIMENSIONS) for j in range(i + 1)])


def with_group_values(vectors: DataFrame, values: DataFrame, groups: int, how: str = "inner") -> DataFrame:
    """Join one row per group; a group may hold most vectors, so these stay where they
    are unless there are too many ``groups`` to broadcast."""
    return vectors.join(broadcast_if_small(values, bound=groups, row_bytes=GROUP_BYTES), "group", how)


def with_distance(vectors: DataFrame, core: DataFrame, groups: int) -> DataFrame:
    """Squared Mahalanobis distance ``d2`` of every vector from its group's core."""
    out = with_group_values(vectors, core, groups, "left")
    for i in range(DIMENSIONS):
        rest = F.col(f"x_{i}") - F.col(f"m_{i}")
        for k in range(i):
            rest = rest - F.col(f"l_{i}{k}") * F.col(f"z_{k}")
        out = out.withColumn(f"z_{i}", rest / F.col(f"l_{i}{i}"))
    d2 = sum((F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(DIMENSIONS)), F.lit(0.0))
    return out.select(*vectors.columns, d2.alias("d2"))


def core_of_nearest(measured: DataFrame, share: float, groups: int) -> DataFrame:
    """Mean and covariance of each group's ``share`` of vectors with the smallest ``d2``."""
    cut = measured.groupBy("group").agg(F.percentile_approx("d2", F.lit(share), F.lit(10_000)).alias("cut"))
    near = with_group_values(measured, cut, groups).where(F.col("d2") <= F.col("cut"))
    pairs = [(i, j) for i in range(DIMENSIONS) for j in range(i, DIMENSIONS)]
    return cholesky(near.groupBy("group").agg(
        *[F.avg(f"x_{i}").alias(f"m_{i}") for i in range(DIMENSIONS)],
        *[(F.covar_pop(f"x_{i}", f"x_{j}") + F.lit(LEAST_SPREAD[i] ** 2 if i == j else 0.0)).alias(f"c_{i}{j}")
          for i, j in pairs]))


def minimum_covariance(vectors: DataFrame, groups: int) -> DataFrame:
    """Each group's core: mean and factored covariance with the least determinant
    that the concentration steps reach, scaled so that its median distance is that
    of a normal distribution."""
    shared_dir(vectors.sparkSession)
    middle = vectors.groupBy("group").agg(
        *[F.percentile_approx(f"x_{i}", 0.5).alias(f"m_{i}") for i in range(DIMENSIONS)])
    off = with_group_values(vectors, middle, groups).groupBy("group").agg(
        *[F.first(f"m_{i}").alias(f"m_{i}") for i in range(DIMENSIONS)],
        *[F.percentile_approx(F.abs(F.col(f"x_{i}") - F.col(f"m_{i}")), 0.5).alias(f"s_{i}")
          for i in range(DIMENSIONS)])
    core = cholesky(off.select(
        "group", *[f"m_{i}" for i in range(DIMENSIONS)],
        *[(F.pow(1.4826 * F.col(f"s_{i}"), 2) + LEAST_SPREAD[i] ** 2 if i == j else F.lit(0.0)).alias(f"c_{i}{j}")
          for i in range(DIMENSIONS) for j in range(i, DIMENSIONS)])).checkpoint()
    settled, first = False, True
    while not settled:
        nearer = core_of_nearest(with_distance(vectors, core, groups), 0.5, groups).checkpoint()
        # the first core is no half of the group, so its determinant says nothing
        fell = nearer.join(core.select("group", F.col("log_det").alias("before")), "group").where(
            F.col("log_det") < F.col("before") - SETTLED)
        settled, first, core = not first and fell.isEmpty(), False, nearer
    scale = with_distance(vectors, core, groups).groupBy("group").agg(
        F.greatest(F.percentile_approx("d2", 0.5) / CHI2_MEDIAN, F.lit(1.0)).alias("scale"))
    return core.join(scale, "group").select(
        "group", *[f"m_{i}" for i in range(DIMENSIONS)],
        *[(F.col(f"l_{i}{j}") * F.sqrt("scale")).alias(f"l_{i}{j}") for i in range(DIMENSIONS) for j in range(i + 1)])


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``distance`` and ``kept``.

    A document is rejected by the fixed rules (fewer than 10 words, or more than
    a fifth of its words in repeated five-word windows) or by its distance.
    Documents of unknown language or source form groups of their own.  When the
    table holds too few documents to estimate anything, only the fixed rules
    apply.  Repeated rows each get a row; an empty table gives an empty result.
    """
    stats = stage(text_statistics(docs.select("doc_id", "text", F.col("lang").cast("string").alias("lang"),
                                              F.col("source").cast("string").alias("source"))), "text-statistics")
    vectors = with_groups(stats).select(
        *stats.columns, "group", *[x.alias(f"x_{i}") for i, x in enumerate(statistic_vector())])
    estimated = vectors.where(~F.col("base_failed") & F.col("group").isNotNull())
    groups = estimated.select("group").distinct().count()
    measured = with_distance(vectors, minimum_covariance(estimated, groups), groups)
    distant = F.coalesce(F.col("d2") > CUTOFF, F.lit(False))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~distant).alias("kept"), F.sqrt("d2").alias("distance"))
