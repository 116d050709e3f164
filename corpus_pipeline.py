"""From raw documents to token ids: clean, deduplicate, mask, mix and encode.

Each stage takes what the one before it kept. All but the last return the
columns of ``documents``; ``run`` writes every stage's result and reads it again.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewatch.llm import corpus_bpe, mixture, private_data, queries, shards, shingle_join, toxicity
from ridewatch.session import stored
from ridewatch.sources.tables import read_named


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity, learnt from the folder's labels, is below the threshold."""
    labels = read_named(spark, sf_dir, "labels").where(~queries.held_out("doc_id"))
    model = toxicity.train(read_named(spark, sf_dir, "documents"), labels)
    return toxicity.toxicity(docs, model, output="_score").where(F.col("_score") < queries.TOXIC).drop("_score")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of texts at least 80 % alike in five-word shingles.

    Ids may repeat or be missing, so rows are told apart by a stored number.
    """
    row, = shards.unused(docs.columns, "_row")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "pipeline")
    groups = shingle_join.similar_texts(rows, key=row, words=5, least=80)
    alike = stored(groups.where(F.col("component") != F.col(row)).select(row, "component"), "pipeline")
    alike = alike.unionByName(alike.select(F.col("component").alias(row), "component").distinct())
    alike = stored(rows.select(row, "doc_id").join(alike, row), "pipeline")
    first = alike.groupBy("component").agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", row)).alias("first"))
    copies = stored(alike.select(row).join(first.select(F.col("first")[row].alias(row)), row, "left_anti"), "pipeline")
    return rows.join(copies, row, "left_anti").select(docs.columns)


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with personal data replaced by its kind; lengths follow the new texts."""
    masked = private_data.with_private_data(docs, private_data.train(docs), mask=True)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The target mixture of domains, languages and sources; a document comes once for each epoch it is in."""
    words = F.regexp_count("text", F.lit(r"\S+"))
    mixed = mixture.mix_sources(queries.with_domain(docs), "doc_id", words, ["domain", "lang", "source"], queries.MIXTURE)
    return mixed.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    ranks = Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken"
    return corpus_bpe.encode_corpus(docs, ranks)


STAGES = [("toxicity", drop_toxic), ("near copies", drop_near_copies), ("personal data", mask_private_data),
          ("mixture", mix), ("token ids", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_named(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return docs
