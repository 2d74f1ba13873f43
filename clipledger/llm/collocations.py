"""Phrase collocations: word sequences that stand together more often than their parts suggest.

Every shard of the texts gives count automata of its frequent word sequences.
These are joined by ranges of first words, and the parts of each phrase are
looked up by composing automata of the phrases asked for with the counts.

A phrase can be frequent only if its words and adjacent pairs are.  These are
counted first, by hash, and marked in a filter of fixed size; longer phrases made
of them follow.  A mark too many costs time but never changes a count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipledger.llm.automata import CountAutomaton, Phrase
from clipledger.llm.text import keep, mixed, read_documents, signed, text_bytes, word_hashes

#: Least occurrences and most words of a phrase, and how many phrases a language lists.
LEAST = 100
LONGEST = 5
LISTED = 2000
#: Language of texts without one.
UNKNOWN = "und"
#: Bits of the filter, as a power of two.  A hash sets the two that its highest and next bits name.
FILTER_BITS = 27
#: Bytes of text that a task reads, and phrases that it gathers, before it hands on what it has.
TEXT_BYTES = 5_000_000
GATHERED = 400_000
#: About how many frequent words and pairs a range of first words covers, and the fewest ranges.
PER_RANGE = 20_000
RANGES = 16
#: Automata that are joined at once.
JOINED = 64

AUTOMATA = "range int, source int, automaton binary"

#: Characters that end a piece of text.
BREAKS = b".,;:!?\n\x0b\x0c\r"
_BREAK = b"."
_TO_BREAK = bytes(_BREAK[0] if i in BREAKS else i for i in range(256))
_BREAK_HASH = word_hashes([_BREAK])[0]
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _tokens(text: bytes | None) -> list[bytes]:
    """The words of a text with A-Z lower-cased, and a break after each piece."""
    return [*(text or b"").lower().translate(_TO_BREAK).replace(_BREAK, b" . ").split(), _BREAK]


class _Chunk:
    """Some texts: all tokens, which text each is from, and the hashes of words and pairs, 0 at breaks."""

    def __init__(self, found: list[tuple[bytes, list[bytes]]]):
        self.langs = [lang for lang, _ in found]
        self.tokens = [token for _, of_text in found for token in of_text]
        self.owner = np.repeat(np.arange(len(found)), [len(of_text) for _, of_text in found])
        hashes = word_hashes(self.tokens)
        ends = hashes == _BREAK_HASH
        self.words = mixed(hashes + mixed(word_hashes(self.langs))[self.owner])
        self.pairs = np.append(mixed(self.words[:-1] * _ODD + self.words[1:]), np.uint64(0))
        self.words[ends] = 0
        self.pairs[ends | np.append(ends[1:], True)] = 0


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Chunk]:

    found, size = [], 0
    for batch in batches:
        for lang, text in zip(text_bytes(batch.column("lang")), text_bytes(batch.column("text")), strict=True):
            found.append((lang, _tokens(text)))
            size += len(text or b"")
            if size >= TEXT_BYTES:
                yield _Chunk(found)
                found, size = [], 0
    if found:
        yield _Chunk(found)


def _marked(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the filter holds; 0 stands for a break and is in no filter."""
    found = hashes != 0
    for shift in (64 - FILTER_BITS, 64 - 2 * FILTER_BITS):
        bit = hashes >> np.uint64(shift) & np.uint64((1 << FILTER_BITS) - 1)
        found &= (known[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
    return found


def _phrases(chunk: _Chunk, known: np.ndarray, longer_known: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from 1, where phrases start whose words and pairs the filter holds, and their hashes.

    If the filter knows longer phrases too, only those that it holds are given.
    """
    linked, hashes = _marked(known, chunk.pairs), chunk.words
    starts = np.flatnonzero(_marked(known, chunk.words))
    yield starts, hashes[starts]
    for length in range(2, LONGEST + 1):
        starts = starts[starts + length <= len(chunk.tokens)]
        starts = starts[linked[starts + length - 2]]
        hashes = mixed(hashes[:-1] * _ODD + chunk.words[length - 1:])
        if longer_known:
            starts = starts[_marked(known, hashes[starts])]
        yield starts, hashes[starts]


def _frequent(docs: DataFrame, least: int, known: np.ndarray | None = None) -> DataFrame:
    """Hashes of the words and adjacent pairs that occur at least that often in a language.

    With a filter that holds these, hashes of the longer phrases made of them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for chunk in _chunks(batches):
            found = ([chunk.words, chunk.pairs] if known is None
                     else [hashes for _, hashes in list(_phrases(chunk, known, False))[2:]])
            every = np.concatenate(found)
            hashes, counts = np.unique(every[every > 0], return_counts=True)
            for at in range(0, len(hashes), 100_000):
                yield pa.RecordBatch.from_arrays([signed(hashes[at:at + 100_000]), pa.array(counts[at:at + 100_000])], ["hash", "n"])
    return docs.mapInArrow(run, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("hash")


def _filter(frequent: DataFrame) -> np.ndarray:
    """The filter as words of 64 bits; tasks set the bits, so no more than these words reach the driver."""
    bits = (frequent.select(F.explode(F.array(
        F.shiftrightunsigned("hash", 64 - FILTER_BITS),
        F.shiftrightunsigned("hash", 64 - 2 * FILTER_BITS).bitwiseAND(F.lit((1 << FILTER_BITS) - 1)))).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("at"))
        .agg(F.bit_or(F.expr("shiftleft(1L, CAST(bit & 63 AS INT))")).alias("bits")).toArrow())
    found = np.zeros(1 << FILTER_BITS - 6, np.int64)
    found[bits.column("at").to_numpy()] = bits.column("bits").to_numpy()
    return found.view(np.uint64)


def _range_of(phrase: Phrase, ranges: int) -> int:
    """The range that holds a phrase (a language, then words), by its language and first two words."""
    return xxhash.xxh3_64_intdigest(b"\0".join(phrase[:3])) % ranges


def _by_range(entries: dict[Phrase, int], ranges: int) -> Iterator[tuple[int, CountAutomaton]]:
    """Automata of the entries, one for each range that has any."""
    dealt: dict[int, list[tuple[Phrase, int]]] = {}
    for entry in sorted(entries.items()):
        dealt.setdefault(_range_of(entry[0], ranges), []).append(entry)
    for place, found in dealt.items():
        yield place, CountAutomaton.build(found)


def _rows(found: Iterable[tuple[int, int, CountAutomaton]]) -> Iterator[pa.RecordBatch]:
    for place, source, automaton in found:
        yield pa.RecordBatch.from_arrays([pa.array([place], pa.int32()), pa.array([source], pa.int32()),
                                          pa.array([automaton.packed()], pa.binary())], ["range", "source", "automaton"])


def _shard_counts(docs: DataFrame, known: np.ndarray, ranges: int) -> DataFrame:
    """Count automata of the phrases in each shard that the filter holds.

    A phrase is its language followed by its words.  The language alone counts all its words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, gathered = shared.value, {}

        def count(phrase: Phrase, n: int) -> None:
            gathered[phrase] = gathered.get(phrase, 0) + n

        def hand_on() -> Iterator[pa.RecordBatch]:
            yield from _rows((place, -1, automaton) for place, automaton in _by_range(gathered, ranges))
            gathered.clear()

        for chunk in _chunks(batches):
            for lang, n in zip(chunk.langs, np.bincount(chunk.owner[chunk.words != 0], minlength=len(chunk.langs)).tolist(), strict=True):
                count((lang,), n)
            for length, (starts, hashes) in enumerate(_phrases(chunk, known, True), 1):
                _, first, times = np.unique(hashes, return_index=True, return_counts=True)
                for at, n in zip(starts[first].tolist(), times.tolist(), strict=True):
                    count((chunk.langs[chunk.owner[at]], *chunk.tokens[at:at + length]), n)
            if len(gathered) >= GATHERED:
                yield from hand_on()
        yield from hand_on()
    return docs.mapInArrow(run, AUTOMATA)


def _in_ranges(rows: DataFrame, work: Callable[[int, Iterator[tuple[int, CountAutomaton]]], Iterator[pa.RecordBatch]],
               schema: str) -> DataFrame:
    """``work`` on each range and its automata, which come one after another, by source."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (row for batch in batches for row in zip(*[batch.column(i).to_pylist() for i in range(3)], strict=True))
        for place, of_range in groupby(found, itemgetter(0)):
            yield from work(place, ((source, CountAutomaton.unpacked(a)) for _, source, a in of_range))
    return rows.repartition("range").sortWithinPartitions("range", "source").mapInArrow(run, schema)


def _joined(place: int, shards: Iterator[tuple[int, CountAutomaton]], least: int) -> Iterator[pa.RecordBatch]:
    """One automaton of the phrases that occur often enough over all shards."""
    waiting: list[CountAutomaton] = []
    for _, automaton in shards:
        waiting.append(automaton)
        if len(waiting) == JOINED:
            waiting = [CountAutomaton.union(waiting)]
    return _rows([(place, -1, CountAutomaton.union(waiting, least))])


def _cuts(phrase: Phrase) -> list[tuple[Phrase, Phrase]]:
    """The first part and the rest, for every cut of the words behind the language."""
    return [(phrase[:k], (phrase[0], *phrase[k:])) for k in range(2, len(phrase))]


def _asked(counts: DataFrame, ranges: int) -> DataFrame:
    """For every range, automata of the parts that each range of phrases asks it for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source, automaton in zip(batch.column("range").to_pylist(), batch.column("automaton").to_pylist(), strict=True):
                parts = {part: 1 for phrase, _ in CountAutomaton.unpacked(automaton).items()
                         for cut in _cuts(phrase) for part in (*cut, phrase[:1])}
                yield from _rows((place, source, asked) for place, asked in _by_range(parts, ranges))
    return counts.mapInArrow(run, AUTOMATA)


def _answers(place: int, found: Iterator[tuple[int, CountAutomaton]]) -> Iterator[pa.RecordBatch]:
    """What the counts of a range, which come first, say to each automaton of asked parts."""
    counts = next(found)[1]
    return _rows((source, place, counts.compose(asked)) for source, asked in found)


def _scored(place: int, found: Iterator[tuple[int, CountAutomaton]]) -> Iterator[pa.RecordBatch]:
    """The phrases of a range with their weakest cut, and the phrases in them that never stand without them."""
    counts = next(found)[1]
    parts = {phrase: n for _, answer in found for phrase, n in answer.items()}
    rows = []
    for phrase, a in counts.items():
        cuts = _cuts(phrase)
        if cuts:
            n = parts[phrase[:1]]
            score, _, left, right = min((1000 * a * n // (parts[first] * parts[rest]), k, parts[first], parts[rest])
                                        for k, (first, rest) in enumerate(cuts))
            inner = {cuts[-1][0], cuts[0][1]} if len(cuts) > 1 else ()
            rows.append({"lang": phrase[0].decode(), "phrase": _text(phrase), "a": a, "l": left, "r": right, "n": n,
                         "score": score, "inner": [_text(part) for part in inner if a >= parts[part]]})
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
            [("lang", pa.string()), ("phrase", pa.string()), *[(name, pa.int64()) for name in ("a", "l", "r", "n", "score")],
             ("inner", pa.list_(pa.string()))]))


def _text(phrase: Phrase) -> str:
    return b" ".join(phrase[1:]).decode()


def collocations(docs: DataFrame, least: int = LEAST, listed: int = LISTED) -> DataFrame:
    """The strongest phrases of each language: ``rank``, ``phrase``, counts ``a``, ``l``, ``r``, ``n`` and ``score``.

    A phrase of 2 to LONGEST words that occurs ``a`` times, at least ``least``,
    scores by how much more often it occurs than its parts, with ``l`` and ``r``
    occurrences among the language's ``n`` words, would meet by chance, in
    thousandths, at its weakest cut.  Phrases that always stand in the same
    longer one are left out.  Words are lower-cased (A-Z only) and never joined
    across punctuation or lines.  Rows without a language share ``und``; NULL and
    empty texts have no words; repeated rows count again; other columns are
    ignored.  Ties go by count, then text.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    frequent = keep(_frequent(docs, least), "collocations")
    known = _filter(frequent)
    longer = keep(_frequent(docs, least, known), "collocations")
    ranges = max(RANGES, (frequent.count() + longer.count()) // PER_RANGE)
    shards = _shard_counts(docs, known | _filter(longer), ranges)
    counts = keep(_in_ranges(shards, lambda place, found: _joined(place, found, least), AUTOMATA), "collocations")
    answers = _in_ranges(counts.unionByName(_asked(counts, ranges)), _answers, AUTOMATA)
    scored = keep(_in_ranges(counts.unionByName(answers), _scored, "lang string, phrase string, a long, l long, r long, "
                             "n long, score long, inner array<string>"), "collocations")
    inner = scored.select("lang", F.explode("inner").alias("phrase")).distinct()
    return (scored.drop("inner").join(inner, ["lang", "phrase"], "left_anti")
            .withColumn("rank", F.expr("row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase)").cast("long"))
            .where(F.col("rank") <= listed).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def list_document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of all stored documents."""
    return collocations(read_documents(spark, tables_dir))
