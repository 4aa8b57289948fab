"""Prepare a document corpus for training a language model.

``run`` takes the ``documents`` of a folder through ``STAGES``.  Every stage
writes what it keeps as Parquet, which the next one reads.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reefer.llm import contamination, jobs, mixing, near_duplicates, quality, token_files
from reefer.llm.tables import land
from reefer.session import run_dir

LEAST_PASSAGE = 7


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Without documents that the quality model rejects."""
    model = quality.train_quality(docs, jobs.read(spark, root, "labels").where(~jobs.held_out()))
    return docs.join(quality.quality_scores(docs, model).where("score < 0.5").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    copies = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Without documents that hold passages of the benchmark of at least ``LEAST_PASSAGE`` words; shorter ones are everyday phrases."""
    held = contamination.contaminated(docs, jobs.read(spark, root, "benchmark"))
    found = held.where(f"n_words >= {LEAST_PASSAGE}").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each source's documents as often as its target weight asks for; ``mix_shard`` and ``mix_place`` give their shuffled order."""
    sizes = land(docs.select("doc_id", "source", mixing.n_words(docs["text"]).alias("size")), "sizes")
    return mixing.draw_mix(docs, mixing.plan_mix(sizes)).select(*docs.columns, "mix_shard", "mix_place")


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token files of all documents in the order of the mix; the result lists each document's place, size and checksum in them."""
    path = run_dir(spark, "corpus_tokens")
    token_files.write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER), jobs.END_ID,
                                  order=("mix_shard", "mix_place"))
    return token_files.read_token_files(spark, path, with_ids=False)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark passages", drop_benchmark),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents`` of ``root``."""
    docs = jobs.read(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = land(stage(spark, docs, root), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, root)
