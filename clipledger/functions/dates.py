"""Date and time column expressions: partition keys, day keys, lenient parsing.

All helpers return ``Column`` expressions built from Spark's own date
functions, so they stay inside generated code and push down where Spark can.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text forms a catalogue extract may use for its dates; each must match the
# whole text (no trimming), and impossible days give NULL.
CATALOGUE_DATE_PATTERNS = ("yyyy-MM-dd", "yyyyMMdd", "yyyy-MM-dd HH:mm:ss")

# Timestamp text in change records, e.g. 2023-10-05T12:34:56.789+0000.
CHANGE_TIMESTAMP_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSxx"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_key(c: Column | str, pattern: str = "yyyyMMdd") -> Column:
    """A date or timestamp as key text: ``yyyyMMdd``, ``yyyy-MM-dd``, ``yyyyMM``, ``MM`` ...

    NULL stays NULL, so rows without a date land in the NULL partition.
    """
    return F.date_format(_col(c), pattern)


def month_number(c: Column | str) -> Column:
    """Month of a date as INT 1-12 (no year), NULL for NULL."""
    return F.month(_col(c))


def lenient_date(c: Column | str, patterns: Sequence[str] = CATALOGUE_DATE_PATTERNS) -> Column:
    """Read date text written in any of ``patterns``; other text gives NULL.

    Each pattern must match the whole text, which starts with a digit.  The first pattern that reads the
    text wins.  Impossible days (2023-02-30) and junk give NULL instead of an
    error, so one bad line never fails a load.
    """
    col = _col(c)
    return F.when(col.rlike("^[0-9]"), F.coalesce(*[F.try_to_date(col, p) for p in patterns]))


def unparsed_date_counts(df: DataFrame, columns: Iterable[str],
                         patterns: Sequence[str] = CATALOGUE_DATE_PATTERNS) -> DataFrame:
    """One row: for each text column, how many non-NULL, non-empty texts no pattern reads."""
    aggs = []
    for name in columns:
        text = F.col(name)
        bad = text.isNotNull() & (text != "") & lenient_date(text, patterns).isNull()
        aggs.append(F.count_if(bad).alias(f"{name}_unparsed"))
    return df.agg(*aggs)


def utc_timestamp_text(c: Column | str, pattern: str = CHANGE_TIMESTAMP_PATTERN) -> Column:
    """Timestamp text carrying its own offset as an instant; unreadable text gives NULL."""
    return F.try_to_timestamp(_col(c), F.lit(pattern))


def local_day(instant: Column | str, zone: str = "UTC") -> Column:
    """Calendar day of an instant in ``zone``."""
    return F.to_date(F.from_utc_timestamp(_col(instant), zone))


def business_day_key(instant: Column | str, zone: str = "UTC", days_back: int = 1,
                     pattern: str = "yyyyMMdd") -> Column:
    """Key of the day ``days_back`` days before the instant's local day in ``zone``.

    The instant is shifted to the zone before the days are subtracted, so the
    local day is the one a person in that zone sees.
    """
    return F.date_format(F.date_sub(local_day(instant, zone), days_back), pattern)


def load_stamp(as_of: datetime | None = None) -> Column:
    """One instant shared by every row of a load: the load's start, or ``as_of``."""
    return F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")


def utc_midnight(day: Column) -> Column:
    """Midnight UTC of a DATE as a TIMESTAMP, independent of the session zone."""
    text = F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" 00:00:00+0000"))
    return F.to_timestamp(text, "yyyy-MM-dd HH:mm:ssxx")
