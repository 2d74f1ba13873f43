"""Mixing sources to target weights by capped water-filling.

Each source's target is its weight's share of the total, but no source is
repeated more than a set number of times: targets stop there, and what they
leave over goes to the other sources by weight.  Documents are then taken
whole, a whole number of times each, chosen by a seeded hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipledger.llm.text import keep, packed, read_documents, unpacked, words

MAX_EPOCHS = 3
SEED = 20240229
#: Weights dealt to the sources in code-point order.
WEIGHTS = (5, 2, 1)
#: Hash slots per level; two levels find the documents of a fractional repetition.
SLOTS = 4096


def cyclic_weights(sources: DataFrame) -> DataFrame:
    """Give the sources (one row each) WEIGHTS in code-point order, repeating, NULL last."""
    place = F.expr("ROW_NUMBER() OVER (ORDER BY source ASC NULLS LAST) - 1")
    return sources.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in WEIGHTS]), (place % len(WEIGHTS) + 1).cast("int")))


def water_fill(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to sources with ``source_size`` and ``weight``.

    Sources reach their cap in the order of cap over weight.  Going through
    them in that order, a source is capped if the level at which it and all
    later sources share what is left lies above its own cap.  Reads one row per
    source.
    """
    order = "ORDER BY cap / weight, source NULLS LAST"
    return (sources.withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
            .withColumns({
                "left": F.expr(f"SUM(source_size) OVER () - (SUM(cap) OVER ({order}) - cap)"),
                "sharing": F.expr(f"SUM(weight) OVER () - (SUM(weight) OVER ({order}) - weight)")})
            .withColumn("level", F.when(F.col("left") / F.col("sharing") < F.col("cap") / F.col("weight"),
                                        F.col("left") / F.col("sharing")))
            .withColumn("level", F.expr(f"FIRST(level, true) OVER ({order})"))
            .withColumn("target", F.coalesce(F.least(F.col("level") * F.col("weight"), F.col("cap")), F.col("cap")))
            .drop("cap", "left", "sharing", "level"))


def _cut(rows: DataFrame, slot: Column, need: Column) -> DataFrame:
    """Per source, the slot in which the running size of the slots reaches what is needed.

    Returns (source, cut, rest): slots below ``cut`` fit whole; ``rest`` is still needed then.
    """
    window = "PARTITION BY source ORDER BY slot"
    return (rows.groupBy("source", slot.alias("slot")).agg(F.sum("size").alias("size"), F.max(need).alias("need"))
            .withColumn("before", F.expr(f"SUM(size) OVER ({window}) - size"))
            .where((F.col("before") <= F.col("need")) & (F.col("before") + F.col("size") > F.col("need")))
            .groupBy("source").agg(F.min("slot").alias("cut"), F.min(F.col("need") - F.col("before")).alias("rest"),
                                   F.min("size").alias("cut_size")))


def _with_source(rows: DataFrame, per_source: DataFrame, how: str = "left") -> DataFrame:
    other = per_source.withColumnRenamed("source", "of_source")
    return rows.join(other, F.col("source").eqNullSafe(F.col("of_source")), how).drop("of_source")


def _sized(text: Column, doc_id: Column, seed: int) -> dict[str, Column]:
    """A text's number of words, and its place in the order of fractional repetitions."""
    size = F.size(words(text)).cast("long")
    return {"size": size, "spot": F.pmod(F.xxhash64(F.lit(seed), doc_id, size), F.lit(SLOTS * SLOTS))}


def plan_sources(rows: DataFrame, weigh=cyclic_weights, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Per source of the sized rows: ``target``, ``whole`` repetitions and the ``limit`` of one more.

    Texts whose ``spot`` lies below the limit get the fractional repetition.
    The limit comes from sizes summed per slot, first coarse, then fine.
    """
    sources = keep(water_fill(weigh(rows.groupBy("source").agg(F.sum("size").alias("source_size"))), max_epochs)
                   .withColumn("whole", F.floor(F.col("target") / F.greatest("source_size", F.lit(1)) + 1e-9))
                   .withColumn("need", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))),
                   "mixing")
    coarse = keep(_cut(_with_source(rows, sources), F.floor(F.col("spot") / SLOTS), F.col("need")), "mixing")
    edge = _with_source(rows, coarse, "inner").where(F.floor(F.col("spot") / SLOTS) == F.col("cut"))
    fine = _cut(edge.select("source", "spot", "size", F.col("rest").alias("need")), F.col("spot") % SLOTS, F.col("need"))
    # The slot at the edge is taken when that comes nearer to what is needed than leaving it.
    limits = _with_source(coarse.select("source", F.col("cut").alias("first")), fine).select(
        "source", (F.col("first") * SLOTS + F.coalesce("cut", F.lit(0))
                   + F.coalesce((2 * F.col("rest") > F.col("cut_size")).cast("int"), F.lit(0))).alias("limit"))
    return keep(_with_source(sources.drop("need", "weight"), limits), "mixing")


def _repeated(rows: DataFrame, plan: DataFrame) -> DataFrame:
    extra = (F.col("spot") < F.coalesce("limit", F.lit(0))).cast("int")
    return _with_source(rows, plan).withColumn(
        "repeats", F.when(F.col("size") > 0, F.col("whole") + extra).otherwise(0).cast("int"))


def _numbered_copies(sizes: DataFrame) -> DataFrame:
    """Rows ``doc_id, source, size`` with repeated ones numbered, so that each has a ``spot`` of its own.

    Equal rows are counted per task, and each count gives its numbers back as
    rows; no task gathers all copies of a row.
    """
    spark = sizes.sparkSession
    same = ["doc_id", "source", "size", "spot"]
    counted = (sizes.withColumn("part", F.spark_partition_id()).groupBy(*same, "part").agg(F.count("*").alias("n"))
               .withColumn("before", F.expr(f"SUM(n) OVER (PARTITION BY {', '.join(same)} ORDER BY part) - n"))
               .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "doc_id", "part"))
    return (counted.select(*same, F.explode(F.sequence("before", F.col("before") + F.col("n") - 1)).alias("copy"))
            .withColumn("spot", F.when(F.col("copy") == 0, F.col("spot")).otherwise(
                F.pmod(F.xxhash64("spot", "copy"), F.lit(SLOTS * SLOTS)))).drop("copy"))


def mix(docs: DataFrame, weigh=cyclic_weights, max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """How often the mix repeats every document: ``repeats``, and ``taken`` words.

    A source's repetition rate (target over size) has a whole part, which all
    its documents get, and a fraction: one more repetition for the documents
    that come first by a seeded hash, until their words come nearest to the
    fraction.  Reruns agree, as the hash covers only the row's id and size.
    Texts that are NULL or empty have size 0 and are never taken.  Rows that
    repeat an id and size each have a place of their own in that order.  Other
    columns are ignored.
    """
    rows = keep(_numbered_copies(docs.select("doc_id", "source", *[c.alias(name) for name, c in _sized(
        F.col("text"), F.col("doc_id"), seed).items()])), "mixing")
    return _repeated(rows, plan_sources(rows, weigh, max_epochs)).select(
        "doc_id", "source", "size", "source_size", "target", "repeats", (F.col("size") * F.col("repeats")).alias("taken"))


def repeat_documents(docs: DataFrame, weigh=cyclic_weights, max_epochs: float = MAX_EPOCHS,
                     seed: int = SEED) -> DataFrame:
    """The mix itself: every document as often as ``mix`` takes it, with its columns.

    Rows that repeat an id and size are taken alike here.
    """
    rows = keep(docs.select("source", *[c.alias(name) for name, c in _sized(
        F.col("text"), F.col("doc_id"), seed).items()]), "mixing")
    sized = packed(docs).withColumns({"source": F.col("row.source"), **_sized(F.col("text"), F.col("row.doc_id"), seed)})
    taken = _repeated(sized, plan_sources(rows, weigh, max_epochs)).where("repeats > 0")
    return unpacked(taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("repeats")))), docs)


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all stored documents."""
    return mix(read_documents(spark, tables_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "repeats")
