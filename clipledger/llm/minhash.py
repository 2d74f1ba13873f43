"""Near-duplicate documents by b-bit minimum hashing over pairs of adjacent words.

Bands of a set's minima are its signatures: sets with a Jaccard similarity of
0.8 or more agree in at least one of them.  Sets that meet in a band are
compared by their sketches, which hold only the low bits of the minima, and
those that these leave possible are compared in full.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipledger.llm.linking import groups
from clipledger.llm.text import mixed, read_documents

#: Words in a shingle.
WIDTH = 2
#: Minima in a band, and bands.  At a similarity of 0.8 a band agrees with a chance of 0.41, so
#: all fail to with one near 5e-8.
ROWS = 4
BANDS = 32


def bands(shingle_set: np.ndarray, lowest: np.ndarray) -> np.ndarray:
    """One hash for each band of minima."""
    rows = lowest[:ROWS * BANDS].astype(np.uint64).reshape(BANDS, ROWS)
    found = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        found = mixed(found + np.uint64(0x9E3779B97F4A7C15) + rows[:, i])
    return found


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``n_shingles``, ``component_id`` and whether the document is ``kept``, for every row.

    Documents whose sets of two-word shingles share 80 % of their union are
    linked; a component is named after its smallest ``doc_id``, which is kept.
    A text of one word is one shingle.  Texts without words (NULL, empty or
    blank) are linked with nothing and kept.  Repeated rows get equal results,
    rows without an id that are linked to a row with one take its component,
    and are not kept then; others without an id have a NULL component and are
    kept.  Other columns are ignored.
    """
    return groups(docs, WIDTH, bands).withColumn("kept", F.expr("doc_id <=> component_id"))


def link_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all stored documents, by two-word shingles."""
    return near_duplicates(read_documents(spark, tables_dir))
