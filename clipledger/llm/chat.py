"""Chat formatting: keep the longest snapshot of each logged conversation, then render it.

Chat logs often hold a conversation again after every turn.  A rolling hash
over the turns gives each conversation one hash per prefix; a conversation
whose whole hash is a prefix hash of a longer one is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipledger.llm.text import keep
from clipledger.sources.tables import read_table

TURN = "<|{role}|>\n{text}<|end|>\n"


def _prefixes(turns: Column) -> Column:
    """Hash of the first turn, of the first two, and so on."""
    zero = F.array().cast("array<bigint>")
    return F.aggregate(turns, zero, lambda done, t: F.concat(done, F.array(F.xxhash64(
        F.coalesce(F.get(done, F.size(done) - 1), F.lit(0)),
        t["role"].isNull(), t["role"], t["text"].isNull(), t["text"]))))


def render(turns: Column, turn: str = TURN) -> Column:
    """The turns in order, each in the given form; NULL roles and texts are empty."""
    before, rest = turn.split("{role}")
    between, after = rest.split("{text}")
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(before), F.coalesce(t["role"], F.lit("")), F.lit(between), F.coalesce(t["text"], F.lit("")), F.lit(after))), "")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation that no longer one begins with: its id, turns and rendered text.

    Turns are ordered by number, NULL first, then role and text; a row that
    repeats exactly counts once.  Equal conversations keep the smallest id.
    Rows without a conversation id belong to none and are left out.  Other
    columns are ignored.  Repeats go before a conversation is gathered, so one
    that was logged very often fits into a task.
    """
    whole = (turns.where("conv_id IS NOT NULL").select("conv_id", "turn", "role", "text").distinct().groupBy("conv_id")
             .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
             .select("conv_id", F.size("turns").alias("n_turns"), _prefixes(F.col("turns")).alias("prefixes"),
                     render(F.col("turns")).alias("text")))
    whole = keep(whole.withColumn("hash", F.element_at("prefixes", -1)), "chat")
    shorter = whole.select(F.explode(F.slice("prefixes", F.lit(1), F.col("n_turns") - 1)).alias("hash")).distinct()
    first = whole.groupBy("hash").agg(F.min("conv_id").alias("conv_id")).join(shorter, "hash", "left_anti")
    return whole.join(first.select("conv_id"), "conv_id").select("conv_id", "n_turns", "text")


def format_stored_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored conversations, collapsed to the longest snapshots and rendered."""
    return format_conversations(read_table(spark, tables_dir, "conversations"))
