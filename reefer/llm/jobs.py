"""The corpus operators as jobs over a folder of tables: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefer.llm import (contamination, html_text, manifest, mixing, near_duplicates, periodic_runs, quality, secrets, token_files, toxicity, url_rules,
                        vector_duplicates)
from reefer.llm.tables import land
from reefer.session import run_dir
from reefer.sources.raw import table_path

TOKENIZER, END_ID = "word_bpe_49k.json", 1
SITE_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(root, table))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training, by its id alone."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    docs = read(spark, root, "documents")
    return secrets.find_secrets(docs, secrets.train_finder(*secrets.examples(docs)))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicates.near_duplicates(read(spark, root, "documents"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents that are toxic, with the probability of every category."""
    docs = read(spark, root, "documents")
    chain = toxicity.train_toxicity(toxicity.with_categories(docs, read(spark, root, "labels")))
    return toxicity.toxicity(docs, chain).where("toxic >= 0.5")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    docs = read(spark, root, "documents")
    sizes = land(docs.select("doc_id", "source", mixing.n_words(F.col("text")).alias("size")), "sizes")
    return mixing.mix_report(sizes, mixing.plan_mix(sizes))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    rules = [url_rules.site_rule(*r) for r in SITE_RULES] + [url_rules.word_rule(w, "block") for w in url_rules.UNWANTED_WORDS]
    return url_rules.judge_urls(read(spark, root, "pages"), rules)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    docs = read(spark, root, "documents")
    model = quality.train_quality(docs, read(spark, root, "labels").where(~held_out()))
    return quality.quality_scores(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    return vector_duplicates.near_vectors(read(spark, root, "embeddings"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    return contamination.contaminated(read(spark, root, "documents"), read(spark, root, "benchmark"))


def token_file_digest(spark: SparkSession, root: str) -> DataFrame:
    path = run_dir(spark, "token_files")
    token_files.write_token_files(read(spark, root, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID)
    return token_files.read_token_files(spark, path, with_ids=False)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its number of characters."""
    pages = read(spark, root, "pages")
    return html_text.main_text(pages, html_text.train_on_pages(pages)).withColumn("n_chars", F.length("text").cast("long"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The longest periodic run of every document, and digests of all its runs and of its text without repetitions.

    The columns of the longest run are NULL in documents without any.  Ties
    go to the earliest, then to the one with the shortest period.
    """
    found = periodic_runs.periodic_runs(docs)
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("back"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("best.start").alias("start"), (-F.col("best.back")).alias("length"), F.col("best.period").alias("period"),
        F.expr("-1000 * best.back div best.period").alias("exponent_milli"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def verification(docs: DataFrame, now: DataFrame) -> DataFrame:
    """Build the manifest of ``docs`` and check their later state ``now`` against it; each proof comes as one digest."""
    proof = F.sha2(F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), ""), 256)
    return manifest.verify(now, manifest.build_manifest(docs)).select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), "folded_root", "verified")
