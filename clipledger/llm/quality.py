"""Quality rules: plain text statistics, then robust outliers per language and source.

The statistics of each text become a vector.  For every (language, source)
group a minimum-covariance-determinant estimate finds the location and scatter
of the most concentrated share of its vectors; texts far from it by Mahalanobis
distance are rejected.  Everything runs as Spark column expressions, and each
step of the estimate is one partial aggregation over the stored vectors, so a
group may hold any share of the rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipledger.llm.text import NOT_SPACE, bind, keep, read_documents, words

WINDOW = 5
SYMBOLS = "[#*$%&|<>]"
#: Each feature and the least standard deviation assumed for it.  Word lengths and capitals vary in
#: every group, so theirs is small beside a group's own spread; the other shares are 0 in most texts.
FEATURES = {"word_length": 0.02, "symbols": 0.04, "repeated_lines": 0.10,
            "repeated_words": 0.10, "capitals": 0.01}
#: Features that are means over a text, so short texts vary more, and the words at which their
#: squared deviation counts half.
MEANS = ("word_length", "capitals")
DAMPING = 100.0
#: The concentrated share of a group that sets its location and scatter.
SHARE = 0.75
#: Concentration steps from the starting medians.
STEPS = 3
#: Squared Mahalanobis distance beyond which a text is rejected.
CUTOFF = 50.0
#: Distance rings per doubling, for cutting off a group's share without sorting it.
RINGS = 16


def repeated_words(found: Column) -> Column:
    """Words inside windows of WINDOW words that occur twice or more in the same text."""
    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW),
                           lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    def covered(keys: Column) -> Column:
        ordered = F.sort_array(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
        twice = bind(ordered, lambda s: F.filter(s, lambda x, i: (
            F.coalesce(F.get(s, i - 1)["key"] == x["key"], F.lit(False))
            | F.coalesce(F.get(s, i + 1)["key"] == x["key"], F.lit(False)))))
        return F.aggregate(
            F.sort_array(F.transform(twice, lambda x: x["at"])),
            F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total")),
            lambda acc, at: F.struct(at.alias("last"), (
                acc["total"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("total")),
            lambda acc: acc["total"])

    def count(hashes: Column) -> Column:
        return bind(windows(hashes), lambda keys: F.when(
            F.size(F.array_distinct(keys)) < F.size(keys), covered(keys)).otherwise(0))

    return F.when(F.size(found) >= WINDOW,
                  bind(F.transform(found, lambda word: F.xxhash64(word)), count)).otherwise(0)


def text_statistics(docs: DataFrame, *carried: str) -> DataFrame:
    """Language, source, the carried columns and the statistics of every text.

    A NULL or empty text has no words and all counts 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
    return (docs.select(*carried, "lang", "source", text.alias("text"), words(F.col("text")).alias("words"))
            .select(*carried, "lang", "source",
                    F.size("words").cast("long").alias("n_words"),
                    F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                    F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                    F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
                    F.size(lines).cast("long").alias("n_lines"),
                    bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                    repeated_words(F.col("words")).cast("long").alias("n_repeat_words"))
            .withColumn("base_failed", (F.col("n_words") < 10)
                        | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
            .withColumn("x", F.array(*features())))


def features() -> list[Column]:
    """The vector of a text: its mean word length on a log scale, and shares on a square-root
    scale, which evens out how much small and large shares vary."""
    def share(part: str, whole: str) -> Column:
        return F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    return [F.log1p(F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1))),
            share("n_symbols", "word_chars"), share("n_dup_lines", "n_lines"),
            share("n_repeat_words", "n_words"), share("n_capitals", "word_chars")]


def _chi_square(x: float, k: int) -> float:
    """Chance that a chi-square variable with k degrees of freedom is at most x."""
    term = total = 1 / (k / 2)
    n = 0
    while term > 1e-12 * total:
        n += 1
        term *= x / 2 / (k / 2 + n)
        total += term
    return total * math.exp(-x / 2 + k / 2 * math.log(x / 2) - math.lgamma(k / 2))


def _consistency(share: float, k: int) -> float:
    """Factor that makes the scatter of the nearest ``share`` of normal vectors that of all."""
    low, high = 1e-6, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi_square(middle, k) < share else (low, middle)
    return share / _chi_square(low, k + 2)


def _with_whitening(groups: DataFrame) -> DataFrame:
    """Add ``w``: the inverse Cholesky factor of the scatter columns ``s_i_j``, row by row."""
    k = len(FEATURES)
    for i in range(k):
        for j in range(i + 1):
            rest = F.col(f"s_{i}_{j}") - sum((F.col(f"l_{i}_{m}") * F.col(f"l_{j}_{m}") for m in range(j)), F.lit(0.0))
            groups = groups.withColumn(f"l_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"l_{j}_{j}"))
    for i in range(k):
        for j in range(i + 1):
            rest = F.lit(1.0) if i == j else -sum((F.col(f"l_{i}_{m}") * F.col(f"w_{m}_{j}") for m in range(j, i)), F.lit(0.0))
            groups = groups.withColumn(f"w_{i}_{j}", rest / F.col(f"l_{i}_{i}"))
    return groups.select("lang", "source", "centre",
                         F.array(*[F.col(f"w_{i}_{j}") for i in range(k) for j in range(i + 1)]).alias("w"))


def _distances(rows: DataFrame, groups: DataFrame, damped: bool = False) -> DataFrame:
    """Add each row's squared Mahalanobis distance in its group, with MEANS damped for short texts if asked."""
    weight = F.sqrt(F.col("n_words") / (F.col("n_words") + DAMPING))
    off = [(F.col("x")[i] - F.col("centre")[i]) * (weight if damped and name in MEANS else F.lit(1.0))
           for i, name in enumerate(FEATURES)]
    terms = [sum((F.col("w")[i * (i + 1) // 2 + j] * off[j] for j in range(i + 1)), F.lit(0.0))
             for i in range(len(FEATURES))]
    groups = groups.withColumnsRenamed({"lang": "g_lang", "source": "g_source"})
    return (rows.join(groups, F.col("lang").eqNullSafe(F.col("g_lang"))
                      & F.col("source").eqNullSafe(F.col("g_source")))
            .withColumn("distance", sum((t * t for t in terms), F.lit(0.0)))
            .drop("g_lang", "g_source", "centre", "w"))


def robust_scatter(rows: DataFrame) -> DataFrame:
    """Location and whitening matrix per (lang, source) of the vectors ``x``.

    Starts from medians and quartile ranges, then repeats: measure distances,
    keep the nearest SHARE of each group, take its mean and covariance.  The
    nearest share is found from counts and moments per distance ring.  A group
    of any size has an estimate, as the least deviations are added to it.
    """
    k, floors = len(FEATURES), list(FEATURES.values())
    pairs = [(i, j) for i in range(k) for j in range(i + 1)]
    by = ["lang", "source"]
    quartiles = rows.groupBy(*by).agg(*[
        F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75]).alias(f"q_{i}") for i in range(k)])
    groups = keep(_with_whitening(quartiles.select(
        *by, F.array(*[F.col(f"q_{i}")[1] for i in range(k)]).alias("centre"),
        *[(F.pow((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349, F.lit(2)) + floors[i] ** 2 if i == j
           else F.lit(0.0)).alias(f"s_{i}_{j}") for i, j in pairs])), "quality")
    scale = _consistency(SHARE, k)
    for _ in range(STEPS):
        ring = F.floor(F.log2(F.col("distance") + 2.0 ** -10) * RINGS)
        rings = _distances(rows, groups).groupBy(*by, ring.alias("ring")).agg(
            F.count("*").alias("n"), *[F.sum(F.col("x")[i]).alias(f"m_{i}") for i in range(k)],
            *[F.sum(F.col("x")[i] * F.col("x")[j]).alias(f"p_{i}_{j}") for i, j in pairs])
        group = "PARTITION BY lang, source"
        near = rings.withColumns({
            "before": F.expr(f"SUM(n) OVER ({group} ORDER BY ring) - n"),
            "all": F.expr(f"SUM(n) OVER ({group})")}).where(F.col("before") < SHARE * F.col("all"))
        means = near.groupBy(*by).agg(*[
            (F.sum(c) / F.sum("n")).alias(c)
            for c in [f"m_{i}" for i in range(k)] + [f"p_{i}_{j}" for i, j in pairs]])
        groups = keep(_with_whitening(means.select(
            *by, F.array(*[F.col(f"m_{i}") for i in range(k)]).alias("centre"),
            *[((F.col(f"p_{i}_{j}") - F.col(f"m_{i}") * F.col(f"m_{j}")) * scale
               + (floors[i] ** 2 if i == j else 0.0)).alias(f"s_{i}_{j}") for i, j in pairs])), "quality")
    return groups


def _kept(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``distance`` (damped for short texts) and ``kept`` to texts that passed the plain rules."""
    return _distances(rows.where("NOT base_failed"), groups, damped=True).withColumn("kept", F.col("distance") <= CUTOFF)


def judge(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of every document row.

    ``base_failed`` marks texts under 10 words and texts of which over a fifth
    repeats; they take no part in the estimates and are not kept.  The others
    are kept unless their distance exceeds CUTOFF.  NULL languages and sources
    form groups of their own; repeated rows are judged alike; other columns are
    ignored.
    """
    rows = keep(text_statistics(docs, "doc_id"), "quality")
    judged = _kept(rows, robust_scatter(rows.where("NOT base_failed")))
    failed = rows.where("base_failed").withColumns({"distance": F.lit(None).cast("double"), "kept": F.lit(False)})
    return judged.unionByName(failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def drop_rejected(docs: DataFrame) -> DataFrame:
    """The documents that ``judge`` keeps, unchanged.

    The statistics are worked out twice, once for the estimates and once beside
    the texts, so that no text is stored or shuffled on the way.
    """
    rows = keep(text_statistics(docs.select("lang", "source", "text")), "quality")
    groups = robust_scatter(rows.where("NOT base_failed"))
    beside = text_statistics(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                                         "lang", "source", "text"), "row")
    return _kept(beside, groups).where("kept").select(*[F.col("row").getField(c).alias(c) for c in docs.columns])


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality statistics and verdict of every stored document."""
    return judge(read_documents(spark, tables_dir))
