"""Token counts without tokenizing: a byte-pair vocabulary compiled to a transducer.

The transducer reads a word character by character.  Its state says how the
characters read so far split into tokens, as far as later characters can still
change that; each transition carries the number of tokens it settles.  White
space sends every state back to the start, so a word's state map is constant,
and the maps of a text's words compose by a running sum over the batch.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipledger.llm.text import read_documents, text_bytes

VOCABULARY = "word_bpe_49k.json"
#: Tokens a model reads at once.
LIMIT = 2048
#: Words whose counts a task remembers before it starts anew.
REMEMBERED = 1_000_000

#: Parts of a lower-cased word that are split on their own.
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


class Transducer:
    """Counts the tokens of words for a byte-pair vocabulary with word-end tokens.

    A token sequence is the vocabulary's own split of a string exactly if each
    neighbouring pair is.  So the last token of a prefix follows from the last
    tokens of shorter prefixes, and a state needs only those from which a token
    can still reach further.  States and transitions are made when first used.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer, models
        spec = json.loads(definition)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self.vocabulary = frozenset(model["vocab"])
        self.begins = frozenset(t.removesuffix(self.end)[:i] for t in model["vocab"]
                                for i in range(1, len(t.removesuffix(self.end)) + 1))
        self.letters = _byte_letters()
        self.whole = Tokenizer.from_str(definition).model
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.open = models.BPE(vocab=model["vocab"], merges=merges)
        self.states: list[tuple] = [((0, "", ""),)]
        self.numbers = {self.states[0]: 0}
        self.moves: dict[tuple[int, str], tuple[int, int]] = {}
        self.stops: dict[tuple[int, str], int] = {}
        self.pairs: dict[tuple[str, str, bool], bool] = {}

    def _fits(self, left: str, right: str, last: bool) -> bool:
        """Whether the vocabulary splits ``left + right`` into just these two tokens."""
        key = (left, right, last)
        if key not in self.pairs:
            split = [t.value for t in (self.whole if last else self.open).tokenize(left + right)]
            self.pairs[key] = split == [t for t in (left, right + self.end * last) if t]
        return self.pairs[key]

    def _last(self, state: tuple, letter: str, last: bool) -> tuple[int, str]:
        """Token count and last token once ``letter`` is read, relative to the state's count."""
        for count, before, since in state:
            token = since + letter
            if token + self.end * last in self.vocabulary and self._fits(before, token, last):
                return count + 1, token
        raise ValueError(f"the vocabulary has no token for {letter!r}")

    def _move(self, at: int, letter: str) -> tuple[int, int]:
        """Next state and settled tokens.

        A state lists, for each place where a token may have begun: tokens up to
        there (relative), the token before it, and the letters since.
        """
        state = self.states[at]
        count, token = self._last(state, letter, False)
        following = tuple((n - count, before, since + letter) for n, before, since in state
                          if since + letter in self.begins) + ((0, token, ""),)
        if following not in self.numbers:
            self.numbers[following] = len(self.states)
            self.states.append(following)
        return self.numbers[following], count

    def _part(self, part: str) -> int:
        """Tokens of one part: the sum over its transitions and its end."""
        letters = [self.letters[b] for b in part.encode()]
        at = total = 0
        for letter in letters[:-1]:
            move = self.moves.get((at, letter))
            if move is None:
                move = self.moves[at, letter] = self._move(at, letter)
            at = move[0]
            total += move[1]
        stop = self.stops.get((at, letters[-1]))
        if stop is None:
            stop = self.stops[at, letters[-1]] = self._last(self.states[at], letters[-1], True)[0]
        return total + stop

    def count(self, word: bytes) -> int:
        """Tokens of a word, which holds no ASCII white space; special tokens in it count one each."""
        text = word.decode()
        pieces = self.special.split(text)
        total = len(pieces) - 1
        for piece in pieces:
            piece = unicodedata.normalize("NFC", piece)
            piece = piece.lower() if "Σ" not in piece else "".join(c.lower() for c in piece)
            total += sum(map(self._part, _PARTS.findall(piece)))
        return total


class _Remembered(dict):
    """Counts by word, each worked out once."""

    def __init__(self, transducer: Transducer) -> None:
        super().__init__()
        self.transducer = transducer

    def __missing__(self, word: bytes) -> int:
        count = self.transducer.count(word)
        if len(word) <= 64:
            self[word] = count
        return count


@functools.lru_cache(maxsize=1)
def _remembered(definition: str) -> _Remembered:
    """The compiled vocabulary, kept for the later tasks of the same worker process."""
    return _Remembered(Transducer(definition))


def count_tokens(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``n_bytes`` and ``n_tokens`` of every document row, for a vocabulary file of the driver's.

    NULL and empty texts have 0 of both.  The file's definition, a few
    megabytes, is sent to the tasks.  Other columns are ignored.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _remembered(definition.value)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                texts = [text or b"" for text in text_bytes(part.column("text"))]
                found = [text.split() for text in texts]
                running = np.cumsum([0, *(known[word] for text in found for word in text)])
                ends = np.cumsum([0, *map(len, found)])
                if len(known) > REMEMBERED:
                    known.clear()
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(list(map(len, texts)), pa.int64()),
                     pa.array(np.diff(running[ends]), pa.int64())], ["doc_id", "n_bytes", "n_tokens"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def count_document_tokens(spark: SparkSession, tables_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Token counts of all stored documents and whether they exceed LIMIT.

    The vocabulary folder defaults to the environment variable TOKENIZER_DIR.
    """
    folder = vocabulary_dir or os.environ["TOKENIZER_DIR"]
    return (count_tokens(read_documents(spark, tables_dir), os.path.join(folder, VOCABULARY))
            .withColumn("over_limit", F.col("n_tokens") > LIMIT))
