"""Benchmark decontamination: documents that hold passages of benchmark items.

A prefix-filtered set join.  Every window of WINDOW item words must occur whole,
so one word of it is enough to find it by: the one that is rarest in the
corpus.  Where that word stands in a document, the window's length and the
word's place in it say where the window would lie; it is then compared word by
word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipledger.llm.text import keep, packed, read_documents, text_bytes, unpacked
from clipledger.sources.tables import read_table

WINDOW = 10
#: Item bytes searched for in one pass.  Larger benchmarks take several passes over the documents.
BLOCK_BYTES = 32_000_000

#: A-Z become a-z, digits, a-z and bytes outside ASCII stay, all else parts words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                 for b in range(256))


def plain_words(text: bytes | None) -> list[bytes]:
    return text.translate(_LETTERS).split() if text else []


def item_windows(found: list[bytes]) -> list[tuple[bytes, ...]]:
    """Windows of WINDOW words; a shorter item is one window, an empty one none."""
    width = min(WINDOW, len(found))
    return [tuple(found[i:i + width]) for i in range(len(found) - width + 1)] if found else []


def _word_counts(docs: DataFrame, vocabulary) -> dict[bytes, int]:
    """How often the benchmark's words occur in the documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in text_bytes(batch.column("text")):
                counts.update(filter(vocabulary.value.__contains__, plain_words(text)))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()),
                                          pa.array(list(counts.values()), pa.int64())], ["word", "n"])
    rows = docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(row["word"]): row["n"] for row in rows.toLocalIterator()}


def _search(docs: DataFrame, items: list[tuple[str | None, bytes]]) -> DataFrame:
    """Add what one block of items hits to ``hits`` (word ranges) and ``items`` (ids)."""
    spark = docs.sparkSession
    windows: dict[tuple[bytes, ...], set] = defaultdict(set)
    for item_id, text in items:
        for window in item_windows(plain_words(text)):
            windows[window].add(item_id)
    vocabulary = spark.sparkContext.broadcast({word for window in windows for word in window})
    counts = _word_counts(docs, vocabulary)
    rarest: dict[bytes, set[tuple[int, int]]] = defaultdict(set)
    for window in windows:
        at = min(range(len(window)), key=lambda i: (counts.get(window[i], 0), window[i], i))
        rarest[window[at]].add((at, len(window)))
    index = spark.sparkContext.broadcast((dict(rarest), dict(windows)))

    def matches(text: bytes | None) -> tuple[int, list[tuple[int, int]], set]:
        prefix, wanted = index.value
        found = plain_words(text)
        ranges, ids = [], set()
        if not prefix.keys().isdisjoint(found):
            for place in [i for i, word in enumerate(found) if word in prefix]:
                for at, length in prefix[found[place]]:
                    start = place - at
                    if start >= 0 and start + length <= len(found):
                        hit = wanted.get(tuple(found[start:start + length]))
                        if hit:
                            ranges.append((start, start + length))
                            ids |= hit
        return len(found), ranges, ids

    schema = docs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, hits, ids = [], [], []
            for text, old_hits, old_ids in zip(text_bytes(batch.column("text")), batch.column("_hits").to_pylist(),
                                               batch.column("_items").to_pylist(), strict=True):
                n, ranges, found = matches(text)
                n_words.append(n)
                hits.append(_merged([*zip(old_hits[::2], old_hits[1::2], strict=True), *ranges]))
                ids.append(sorted({*old_ids, *found} - {None}))
            for name, values in (("_n_words", n_words), ("_hits", hits), ("_items", ids)):
                at = batch.schema.get_field_index(name)
                batch = batch.set_column(at, name, pa.array(values, batch.schema.field(name).type))
            yield batch
    return docs.mapInArrow(run, schema)


def _merged(ranges: list[tuple[int, int]]) -> list[int]:
    """Union of word ranges as a flat list of starts and ends."""
    flat: list[int] = []
    for start, end in sorted(ranges):
        if flat and start <= flat[-1]:
            flat[-1] = max(flat[-1], end)
        else:
            flat += [start, end]
    return flat


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``_n_words``, ``_hits`` and ``_items`` to the documents.

    ``_hits`` are the word ranges covered by benchmark windows (starts and ends
    in turn), ``_items`` the ids of items with a window there, sorted as text.
    NULL and empty texts have no words.  Items with a NULL id are searched for
    but not named.  Repeated items count once; document rows are independent
    and keep their columns.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), F.col("text")).where("text IS NOT NULL")
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-total // BLOCK_BYTES))
    found = docs.withColumns({"_n_words": F.lit(0).cast("long"), "_hits": F.array().cast("array<int>"),
                              "_items": F.array().cast("array<string>")})
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        found = _search(found if block == 0 else keep(found, "decontamination"),
                        [(row["id"], row["text"].encode()) for row in part.toLocalIterator()])
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage."""
    return unpacked(find_leaks(packed(docs), benchmark).where(F.size("_hits") == 0), docs)


def read_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "benchmark")


def match_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every stored document: words hit, and how many and which items."""
    found = find_leaks(read_documents(spark, tables_dir).select("doc_id", "text"), read_benchmark(spark, tables_dir))
    lengths = F.transform("_hits", lambda at, i: F.when(i % 2 == 1, at).otherwise(-at).cast("long"))
    return found.select("doc_id", F.col("_n_words").alias("n_words"),
                        F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_hit"),
                        F.size("_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("_items", ","), 256).alias("items_sha256"),
                        (F.size("_hits") > 0).alias("contaminated"))
