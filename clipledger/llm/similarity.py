"""Near-duplicate documents: a Jaccard join on word shingles by partition signatures.

Two shingle sets with a Jaccard similarity of at least 0.8 differ in so few
shingles that, once all possible shingles are dealt into enough parts, some
parts hold the same shingles in both sets.  Each part of a set is one
signature, and similar sets of the same size band meet in it.  Candidates are
then compared exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipledger.llm.linking import PERCENT, chosen, classes, groups, place
from clipledger.llm.text import NOT_SPACE, keep, mixed, packed, read_documents, unpacked

#: Words in a shingle.
WIDTH = 5
#: Size bands grow by this factor; a set near the end of its band also signs for the next.
BAND = 2.0
#: Shingles in a part, for the largest sets of a band; sets of few shingles use smaller parts.
PART = 5.0
#: Signatures a set gives per band, from as many ways of dealing the shingles as that takes.  At
#: a similarity of 0.8 one agrees with a chance of about a third, so all fail to with one near 1e-11.
SIGNATURES = 64


def signatures(shingle_set: np.ndarray, lowest: np.ndarray | None = None) -> np.ndarray:
    """Signatures of a set: for each band, way of dealing and part, a hash of the shingles in that part."""
    size, found = len(shingle_set), []
    values = mixed(shingle_set)
    own = int(np.floor(np.log(size) / np.log(BAND) + 1e-9))
    above = int(np.floor(np.log(size * 100 / PERCENT) / np.log(BAND) + 1e-9))
    for band in range(own, above + 1):
        largest = BAND ** (band + 1)
        parts = int(np.ceil(largest / min(PART, max(1.0, largest / 4))))
        ways = np.arange(-(-SIGNATURES // parts), dtype=np.uint64)
        part = mixed(shingle_set[None, :] + ways[:, None] + np.uint64(1)) % np.uint64(parts)
        used = part < SIGNATURES
        width = min(parts, SIGNATURES)
        sums = np.zeros(len(ways) * width, np.uint64)
        np.add.at(sums, (part + ways[:, None] * np.uint64(width))[used].astype(np.intp), np.broadcast_to(values, part.shape)[used])
        filled = np.flatnonzero(sums)
        found.append(mixed(sums[filled] ^ mixed(filled.astype(np.uint64) + np.uint64(band << 40))))
    return np.concatenate(found)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``n_shingles`` and ``component_id`` of every document row.

    The component is named after its smallest ``doc_id``.  Texts without words
    (NULL, empty or blank) are linked with nothing and keep their own id.
    Repeated rows get equal results.
    """
    return groups(docs, WIDTH, signatures)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of every component: the one with the smallest id, NULL ids last.

    Where that row repeats, one copy stays.  Texts without words all stay.
    Other columns are kept.
    """
    rows = classes(docs, WIDTH, signatures)
    stay = keep(rows.where("class IS NOT NULL").groupBy("class").agg(F.min(F.struct(
        F.col("place.doc_id").isNull(), "place")).alias("first")).select("first.place"), "similarity")
    all_rows = packed(docs)
    has_words = F.coalesce(F.col("text").rlike(NOT_SPACE), F.lit(False))
    named = all_rows.where(has_words).withColumn("place", place(F.col("row.doc_id"), F.col("text")))
    return unpacked(chosen(named, stay).drop("place").unionByName(all_rows.where(~has_words)), docs)


def link_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all stored documents."""
    return near_duplicates(read_documents(spark, tables_dir))
