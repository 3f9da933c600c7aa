"""Chat rendering after collapsing cumulative snapshots.

Chat logs often store a conversation again after every turn. A hash over each prefix of
its turns identifies a logged conversation that is the beginning of a longer one; only
maximal conversations are rendered for training.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.llm.common import read_table, saved

START, END = "<|im_start|>", "<|im_end|>"


def rendered(turns: str = "turns") -> Column:
    """Turns as marked messages. Markers inside a text are broken by a space."""
    plain = lambda text: F.regexp_replace(text, r"<\|", "< |")
    message = lambda t: F.concat(F.lit(START), plain(t["role"]), F.lit("\n"), plain(t["text"]), F.lit(f"{END}\n"))
    return F.array_join(F.transform(turns, message), "")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns``, ``n_snapshots`` and rendered ``text`` of every conversation
    that is no proper prefix of another.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``. Turns follow ``turn``; a
    repeated row counts once; null roles and texts are read as empty. Of equal
    conversations the one with the smallest id stays, and ``n_snapshots`` counts them all.
    Turns without ``conv_id`` form one conversation, whose ``conv_id`` is null. An empty table gives an empty result."""
    whole = lambda c: F.coalesce(F.col(c), F.lit(""))
    turn = F.struct("turn", whole("role").alias("role"), whole("text").alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_set(turn)).alias("turns"))
    step = lambda hashes, t: F.concat(hashes, F.array(F.sha2(F.concat_ws(
        "\x1f", F.coalesce(F.element_at(hashes, -1), F.lit("")), F.sha2(t["role"], 256), F.sha2(t["text"], 256)), 256)))
    none = F.array().cast("array<string>")
    logged = saved(grouped.withColumn("prefixes", F.aggregate(
        "turns", none, lambda hashes, t: F.when(F.size(hashes) == 0, F.array(F.sha2(F.concat_ws(
            "\x1f", F.sha2(t["role"], 256), F.sha2(t["text"], 256)), 256))).otherwise(step(hashes, t)))))
    distinct = (logged.groupBy(F.element_at("prefixes", -1).alias("whole"))
                .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_snapshots")))
    begun = (logged.select(F.explode(F.slice("prefixes", 1, F.greatest(F.size("prefixes") - 1, F.lit(0)))).alias("whole"))
             .distinct())
    maximal = distinct.join(begun, "whole", "left_anti").select(F.col("conv_id").alias("first_id"), "n_snapshots")
    return logged.join(maximal, F.col("conv_id").eqNullSafe(F.col("first_id"))).select(
        "conv_id", F.size("turns").alias("n_turns"), "n_snapshots", rendered().alias("text"))


def training_chats(spark: SparkSession, source_dir: str) -> DataFrame:
    """All maximal conversations of the log, rendered for training."""
    return maximal_conversations(read_table(spark, source_dir, "conversations"))
