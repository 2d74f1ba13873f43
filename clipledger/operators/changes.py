"""Applying tagged change rows (insert, update, delete) to a table without a table format.

The target is never rewritten in place: the result is a DataFrame the caller
writes to a new location.  The plan avoids a full outer join of the target:

* updates and deletes: the target is left-joined with the (small) update and
  delete set; adaptive execution broadcasts that side once its real size is
  known and splits a skewed target key otherwise;
* inserts: the target's keys are semi-joined to the insert keys first, and the
  inserts anti-joined against that small result.

A change matches a target row when every key column is non-NULL and equal;
change types are compared exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clipledger.functions.conform import conform
from clipledger.functions.dates import utc_timestamp_text


class ConflictingChanges(ValueError):
    """Raised when one target row is matched by two or more update or delete changes."""


def parse_change_text(changes: DataFrame, date_cols: Sequence[str] = ("date",),
                      timestamp_cols: Sequence[str] = ("video_publish_datetime",)) -> DataFrame:
    """Read change rows' date text (``yyyy-MM-dd``) and offset timestamp text as typed values."""
    parsed = {c: F.try_to_date(F.col(c), "yyyy-MM-dd") for c in date_cols}
    parsed.update({c: utc_timestamp_text(c) for c in timestamp_cols})
    return changes.withColumns(parsed)


def _all_present(key: Sequence[str]):
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return cond


def conflicting_keys(target: DataFrame, changes: DataFrame, key: Sequence[str],
                     type_col: str = "type") -> DataFrame:
    """Keys matched by two or more update/delete changes that also match a target row."""
    edits = changes.where(F.col(type_col).isin("update", "delete") & _all_present(key))
    repeated = (edits.groupBy(*key).agg(F.count(F.lit(1)).alias("changes"))
                .where(F.col("changes") >= 2))
    return repeated.join(target.select(*key), list(key), "left_semi")


def apply_changes(target: DataFrame, changes: DataFrame, key: Sequence[str],
                  type_col: str = "type", check_conflicts: bool = True) -> DataFrame:
    """The target's rows after applying ``changes``.

    ``update`` replaces every column of every matched row with the change's
    values (NULLs included); ``delete`` removes every matched row; ``insert``
    adds the change only if it matches no target row (repeats included).  Other
    types, unmatched updates and deletes, and matched inserts do nothing.
    ``changes`` must carry the target's columns by name (extra columns are
    ignored) plus ``type_col``.  With ``check_conflicts`` the call raises
    :class:`ConflictingChanges` before anything is returned if a target row is
    matched by two or more update or delete changes.
    """
    key = list(key)
    columns = target.columns
    if type_col not in changes.columns:
        raise ValueError(f"changes lack the type column {type_col!r}")
    with_op = StructType(target.schema.fields + [StructField("_op", StringType())])
    typed = conform(changes.withColumn("_op", F.col(type_col)), with_op)

    if check_conflicts:
        clash = conflicting_keys(target, typed.withColumnRenamed("_op", type_col), key, type_col)
        if not clash.isEmpty():
            raise ConflictingChanges(
                "a target row is matched by two or more update or delete changes")

    edits = (typed.where(F.col("_op").isin("update", "delete") & _all_present(key))
             .select(*key, "_op", *[F.col(c).alias(f"_new_{c}") for c in columns if c not in key]))
    joined = target.join(edits, key, "left")
    is_update = F.col("_op") == "update"
    kept = (joined.where(F.col("_op").isNull() | is_update)
            .select(*[F.col(c) if c in key
                      else F.when(is_update, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
                      for c in columns]))

    inserts = typed.where(F.col("_op") == "insert").drop("_op")
    insert_keys = inserts.where(_all_present(key)).select(*key).distinct()
    taken = target.select(*key).join(insert_keys, key, "left_semi").distinct()
    added = inserts.join(taken, key, "left_anti").select(*columns)
    return kept.unionByName(added)
