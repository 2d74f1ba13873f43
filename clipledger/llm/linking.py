"""Groups of documents that share most of their shingles, from signatures in which such documents meet.

The callers choose the signatures.  Sets that meet are ruled out by their
sketches where these show them to be unlike; the others are compared in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipledger.llm import sketches
from clipledger.llm.components import components
from clipledger.llm.text import keep, lowered_words, mixed, shingles, signed, text_bytes

#: Linked sets share at least this percentage of their union.
PERCENT = 80
#: Named sets that each set is first compared with in full.
LIKEST = 2
#: Where more sets than this meet in a signature across classes, they are compared in blocks.
CROWD = 32
#: About how many sets, and shingles of all its sets, a block has at most.
BLOCK_SETS = 1000
BLOCK_SHINGLES = 250_000


def set_key(shingle_set: np.ndarray) -> int:
    """One 64-bit key per distinct set."""
    return int(mixed(np.add.reduce(mixed(shingle_set + np.uint64(1)), keepdims=True)
                     ^ np.uint64(len(shingle_set)))[0])


def _keys(sets: list[np.ndarray]) -> pa.Array:
    """Keys as Spark's signed LONG; an empty set has none."""
    return pa.array([int(np.uint64(set_key(s)).astype(np.int64)) if len(s) else None for s in sets], pa.int64())


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = pa.array(np.cumsum([0, *map(len, values)]), pa.int32())
    return pa.ListArray.from_arrays(ends, signed(np.concatenate([np.empty(0, np.uint64), *values])))


def place(doc_id: Column, text: Column) -> Column:
    """What tells rows of documents apart: the id, which may be NULL or repeat, and the text."""
    return F.struct(doc_id.cast("long").alias("doc_id"), F.xxhash64(text).alias("text"))


def describe(docs: DataFrame, width: int, sign: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Set size, key, sketch and signatures of every document row; without words the key is NULL.

    ``sign(shingles, minima)`` gives the signatures of a set that has shingles.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, np.uint64)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                sets = [shingles(lowered_words(text), width) for text in text_bytes(part.column("text"))]
                lowest = [sketches.minima(s) if len(s) else none for s in sets]
                yield pa.RecordBatch.from_arrays([
                    part.column("place"), pa.array([len(s) for s in sets], pa.int64()), _keys(sets),
                    _lists([sketches.pack(m) if len(m) else none for m in lowest]),
                    _lists([sign(s, m) if len(s) else none for s, m in zip(sets, lowest, strict=True)]),
                ], ["place", "n_shingles", "key", "sketch", "signatures"])
    return docs.select(place(F.col("doc_id"), F.col("text")).alias("place"), "text").mapInArrow(
        run, "place struct<doc_id:long,text:long>, n_shingles long, key long, sketch array<long>, signatures array<long>")


def _linked(pairs: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """The pairs (a, b) of set keys whose texts are similar enough, compared exactly."""
    both = (pairs.join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, last = None, None
        for batch in batches:
            good = []
            for b, text_a, text_b in zip(batch.column("b").to_pylist(), text_bytes(batch.column("text_a")),
                                         text_bytes(batch.column("text_b")), strict=True):
                if b != last_key:
                    last_key, last = b, shingles(lowered_words(text_b), width)
                other = shingles(lowered_words(text_a), width)
                shared = len(np.intersect1d(last, other, assume_unique=True))
                good.append(100 * shared >= PERCENT * (len(last) + len(other) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))
    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _plausible_pairs(pairs: DataFrame, marks: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sketches leave a link possible, with the estimated similarity."""
    return (pairs.join(marks.select(F.col("key").alias("a"), F.col("sketch").alias("one")), "a")
            .join(marks.select(F.col("key").alias("b"), F.col("sketch").alias("two")), "b")
            .select("a", "b", F.expr(sketches.estimate("one", "two")).alias("estimate"))
            .where(F.col("estimate") >= sketches.PLAUSIBLE))


def _named_pairs(met: DataFrame, marks: DataFrame) -> DataFrame:
    """Each set with the LIKEST nearest, by sketch, of the sets that its signatures name.

    A signature names its most central set (the one that meets most others) and
    two that are picked by hash.  In a group of copies edited at random, the
    central ones are the least edited, which all linked copies are near to.
    """
    central = met.groupBy("key").agg(F.sum("n").alias("central"))
    named = met.join(central, "key").groupBy("signature").agg(F.array_distinct(F.array(
        F.max_by("key", F.struct("central", "key")), F.min_by("key", F.xxhash64("key")),
        F.max_by("key", F.xxhash64("key")))).alias("all"))
    pairs = (met.join(named, "signature").select("key", F.explode("all").alias("named")).where("key != named")
             .select(F.col("key").alias("a"), F.col("named").alias("b")).distinct())
    return (_plausible_pairs(pairs, marks)
            .groupBy("a").agg(F.sort_array(F.collect_set(F.struct("estimate", "b")), asc=False).alias("near"))
            .select("a", F.explode(F.slice("near", 1, LIKEST)).alias("near"))
            .select(F.least("a", "near.b").alias("a"), F.greatest("a", "near.b").alias("b")).distinct())


def _placed(met: DataFrame, found: DataFrame) -> DataFrame:
    """The sets of each signature with their class, in signatures where several classes meet."""
    placed = met.join(found.withColumnRenamed("node", "key"), "key", "left").withColumn(
        "class", F.coalesce("component", "key"))
    several = placed.groupBy("signature").agg(F.min("class").alias("x"), F.max("class").alias("y")).where("x != y")
    return placed.join(several.select("signature"), "signature").select("signature", "key", "class")


def _rest_pairs(met: DataFrame, found: DataFrame, marks: DataFrame) -> DataFrame:
    """All pairs that meet in a signature but are not in one class yet, where no crowd meets."""
    placed = keep(_placed(met.where(F.col("n") <= CROWD), found), "linking")
    pairs = (placed.alias("one").join(placed.alias("two"), F.expr(
        "one.signature = two.signature AND one.key < two.key AND one.class != two.class"))
        .select(F.col("one.key").alias("a"), F.col("two.key").alias("b")).distinct())
    return _plausible_pairs(pairs, marks).select("a", "b")


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share, as a matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    owner, column = owner[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(common.sum()), 2048):
        here = slice(*np.searchsorted(column, [first, first + 2048]))
        part = np.zeros((len(sets), 2048), np.float32)
        part[owner[here], column[here] - first] = 1
        shared += part @ part.T
    np.fill_diagonal(shared, [len(s) for s in sets])
    return shared


def _plausible_members(block: pa.Table) -> pa.Table:
    """The sets of two blocks that may have a link to another class within them."""
    near = sketches.plausible(block.column("sketch").combine_chunks().values.to_numpy().view(np.uint64)
                              .reshape(-1, sketches.WORDS), block.column("class").to_numpy())
    return block.select(["hub", "key", "class"]).filter(pa.array(near))


def _block_links(block: pa.Table) -> pa.Table:
    """Each set of two blocks with the first one that links within them lead to."""
    keys, links = block.column("key").to_numpy(), {"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())}
    if len(pc.unique(block.column("class"))) > 1:
        sets = [s.values.to_numpy() for s in block.column("shingles")]
        shared, sizes = shared_shingles(sets), np.array([len(s) for s in sets])
        linked = 100 * shared >= PERCENT * (sizes[:, None] + sizes - shared)
        first, before = np.arange(len(keys)), None
        while before is None or (first != before).any():
            before, first = first, np.where(linked, first, len(keys)).min(axis=1)
        other = first != np.arange(len(keys))
        links = {"a": keys[other], "b": keys[first[other]]}
    return pa.table(links)


def _block_pairs(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """The members of each hub dealt into blocks by hash, once for every two blocks (i, j)."""
    own = F.pmod(F.xxhash64("key"), F.col("blocks"))
    return (members.join(blocks, "hub")
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .where((own != F.col("other")) | (F.col("blocks") == 1))
            .select("hub", F.least(own, "other").alias("i"), F.greatest(own, "other").alias("j"), "key", "class"))


def _crowd_links(met: DataFrame, found: DataFrame, marks: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Links across classes where crowds meet, from comparisons block by block.

    Crowded signatures with the same most central set hold much the same sets,
    so their sets are put together and compared once.  Sketches first tell
    which sets may have a link to another class at all; only these are compared
    in full.  Every two blocks of a crowd are one group of bounded size, which
    returns at most a link a set.
    """
    central = met.groupBy("key").agg(F.sum("n").alias("central"))
    placed = keep(_placed(met.where(F.col("n") > CROWD), found), "linking")
    hubs = (placed.join(central, "key").groupBy("signature")
            .agg(F.max_by("key", F.struct("central", "key")).alias("hub")))
    members = keep(placed.join(hubs, "signature").select("hub", "key", "class").distinct(), "linking")
    blocks = members.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    likely = keep(_block_pairs(members, blocks).join(marks.select("key", "sketch"), "key").groupBy("hub", "i", "j")
                  .applyInArrow(_plausible_members, "hub long, key long, class long").distinct(), "linking")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("key"), _lists(
                [shingles(lowered_words(text), width) for text in text_bytes(batch.column("text"))])], ["key", "shingles"])
    sets = keep(texts.join(likely.select("key").distinct(), "key", "left_semi").select("key", "text")
                .mapInArrow(run, "key long, shingles array<long>"), "linking")
    blocks = (likely.join(sets.select("key", F.size("shingles").alias("size")), "key").groupBy("hub").agg(F.greatest(
        F.ceil(F.sum("size") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_SETS)).alias("blocks")))
    return (_block_pairs(likely, blocks).join(sets, "key").groupBy("hub", "i", "j")
            .applyInArrow(_block_links, "a long, b long"))


def chosen(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``place`` is among the (distinct) given ones, one row each."""
    return docs.join(places, "place").dropDuplicates(["place"])


def classes(docs: DataFrame, width: int, sign: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Place, set size, set key and class of every document row.

    ``class`` is the lowest set key reachable by links; rows without words have
    no key and no class.  Equal sets share a key, so a group of copies counts
    as one set.  First each set is compared with the likest sets that its
    signatures name, which puts groups of near copies into one class without
    listing their pairs.  Sets that still meet across classes are then compared
    too: pair by pair where few meet, and in blocks where crowds do.
    """
    sets = keep(describe(docs, width, sign), "linking")
    signs = sets.where("key IS NOT NULL").select("key", F.explode("signatures").alias("signature"))
    shared = (signs.groupBy("signature").agg(F.min("key").alias("x"), F.max("key").alias("y"))
              .where("x != y").select("signature"))
    met = keep(signs.join(shared, "signature").distinct(), "linking")
    met = keep(met.join(met.groupBy("signature").agg(F.count("*").alias("n")), "signature"), "linking")
    marks = keep(sets.select("key", "place", "sketch").join(met.select("key").distinct(), "key")
                 .groupBy("key").agg(F.min("place").alias("place"), F.min("sketch").alias("sketch")), "linking")
    texts = keep(chosen(docs.select(place(F.col("doc_id"), F.col("text")).alias("place"), "text"),
                        marks.select("place", "key")).select("key", "text"), "linking")
    links = keep(_linked(keep(_named_pairs(met, marks), "linking"), texts, width), "linking")
    found = keep(components(links), "linking")
    for more in (lambda: _linked(keep(_rest_pairs(met, found, marks), "linking"), texts, width),
                 lambda: _crowd_links(met, found, marks, texts, width)):
        links = keep(more(), "linking")
        if not links.isEmpty():
            found = keep(components(found.select(F.col("node").alias("a"), F.col("component").alias("b"))
                                    .unionByName(links)), "linking")
    return sets.select("place", "n_shingles", "key").join(
        found.withColumnRenamed("node", "key"), "key", "left").select(
        "place", "n_shingles", "key", F.coalesce("component", "key").alias("class"))


def groups(docs: DataFrame, width: int, sign: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document row.

    The component is named after its smallest ``doc_id``.  Texts without words
    (NULL, empty or blank) are linked with nothing and keep their own id.
    Repeated rows get equal results.
    """
    rows = keep(classes(docs, width, sign), "linking").withColumn("doc_id", F.col("place.doc_id"))
    names = rows.where("class IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("component_id"))
    return rows.join(names, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
