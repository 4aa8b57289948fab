"""Preference pairs for training on chosen and rejected conversations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def turns_of(turns: DataFrame, kind: str) -> DataFrame:
    return turns.select("pair_id", F.lit(kind).alias("kind"), F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))


def header(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), turn["role"], F.lit("\n"))


def rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(header(t), t["text"], F.lit(CLOSE))), "")


def trained_spans(turns: Column) -> Column:
    """``start, end`` (characters, end exclusive) of what the assistant says in the rendered turns, closing mark included."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(header(turn))
        end = begin + F.length(turn["text"]) + len(CLOSE)
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == "assistant", F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, start, add, lambda state: state["spans"])


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row for each pair: the turns both conversations share as prompt, then the two completions.

    Both tables have ``pair_id, turn, role, text``; other columns are
    ignored.  Turns count in the order of ``turn``, then role and text;
    exact repeats of a row count once.  NULL roles and texts read as empty.
    Conversations that never differ have empty completions, and a
    conversation that one of the tables lacks has no turns.  Result:
    ``pair_id, common_turns, prompt, chosen, chosen_spans, rejected,
    rejected_spans``; only characters in the spans are trained on.
    """
    both = turns_of(chosen, "chosen").unionByName(turns_of(rejected, "rejected")).groupBy("pair_id").agg(
        *(F.transform(F.array_sort(F.collect_set(F.when(F.col("kind") == k, F.col("t")))), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias(k)
          for k in ("chosen", "rejected")))
    same = F.transform(F.arrays_zip("chosen", "rejected"), lambda z: z["chosen"].eqNullSafe(z["rejected"]))
    first = F.array_position(same, False).cast("int")
    both = both.withColumn("common_turns", F.when(first > 0, first - 1).otherwise(F.size("chosen")))
    rest = lambda k: F.slice(k, F.col("common_turns") + 1, F.greatest(F.size(k), F.lit(1)))
    return both.select("pair_id", "common_turns", rendered(F.slice("chosen", F.lit(1), F.col("common_turns"))).alias("prompt"),
                       rendered(rest("chosen")).alias("chosen"), trained_spans(rest("chosen")).alias("chosen_spans"),
                       rendered(rest("rejected")).alias("rejected"), trained_spans(rest("rejected")).alias("rejected_spans"))
