"""Words of texts, as Spark columns and as bytes inside tasks, and tables kept between steps."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipledger.session import fresh_folder
from clipledger.sources.tables import read_table

DOCUMENTS = "documents"
SPACE = r"[ \t\n\x0B\f\r]"
NOT_SPACE = r"[^ \t\n\x0B\f\r]"

#: Odd 64-bit multipliers, one per position of a word in a window.
_POSITIONS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                       0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DOCUMENTS)


def words(text: Column) -> Column:
    """The words of a text (runs without ASCII white space); NULL has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def keep(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    Later steps then start from stored rows, which survive lost executors, and
    Spark knows their size when it chooses joins.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, job)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def packed(docs: DataFrame) -> DataFrame:
    """The texts and, in one column ``row``, all other columns, whatever their names."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), "text")


def unpacked(df: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, from ``row`` and ``text``."""
    return df.select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def text_bytes(column: pa.Array) -> list[bytes | None]:
    """UTF-8 bytes of an Arrow text column, without decoding them."""
    return column.cast(pa.binary() if pa.types.is_string(column.type) else pa.large_binary()).to_pylist()


def lowered_words(text: bytes | None) -> list[bytes]:
    """Words of a text with A-Z lower-cased; other letters keep their case."""
    return text.lower().split() if text else []


def word_hashes(found: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(found: list[bytes], width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the word windows; a shorter text is one window."""
    if not found:
        return np.empty(0, np.uint64)
    hashes = word_hashes(found)
    width = min(width, len(found))
    windows = np.zeros(len(found) - width + 1, np.uint64)
    for i in range(width):
        windows = mixed(windows + hashes[i:i + len(windows)] * _POSITIONS[i % len(_POSITIONS)])
    return np.unique(windows)


def signed(values) -> pa.Array:
    """Unsigned 64-bit hashes as the signed values Spark's LONG holds."""
    return pa.array(np.asarray(values, dtype=np.uint64).view(np.int64))
