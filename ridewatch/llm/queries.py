"""The operators applied to whole tables of a data folder.

Every query takes ``(spark, data_dir)`` and returns one row per record, with
digests in place of long results so that runs can be compared. Tokenizer files
come from the folder in ``TOKENIZER_DIR`` unless one is given.
"""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewatch.functions.shipping import ship_by_value
from ridewatch.llm import (cap_filters, collocations, corpus_bpe, mixture, neighbour_graphs, private_data, shards,
                           shingle_join, token_counts, top_products, toxicity, warc)
from ridewatch.session import run_dir
from ridewatch.sources.tables import read_named

SHARDS = 40
TOKEN_LIMIT = 512
TOXIC = 0.7
#: Sources that hold crawled pages; all others are curated collections.
CRAWLS = ("src0",)
MIXTURE = {("curated",): 2.0, ("web",): 1.0, ("curated", "en"): 3.0, ("web", "en"): 3.0}


def _tokenizer(name: str, folder: str | None) -> Path:
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def _bytes(text: str) -> Column:
    return F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("bigint")


def _digest_ids(batches):
    for batch in batches:
        ids, decoded = batch.column("token_ids"), batch.column("decoded")
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "n_tokens": pa.compute.list_value_length(ids).cast(pa.int64()),
            "ids_sha256": [hashlib.sha256(x.values.to_numpy().astype("<u4").tobytes()).hexdigest() for x in ids],
            "decoded_sha256": [hashlib.sha256(x.as_buffer() or b"").hexdigest() for x in decoded]})


def byte_bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and give digests of both."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken", tokenizer_dir)
    docs = read_named(spark, data_dir, "documents").select("doc_id", "text")
    decoded = corpus_bpe.decode_corpus(corpus_bpe.encode_corpus(docs, ranks), ranks)
    return decoded.mapInArrow(_digest_ids, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents on 40 equal shards by key, their slots, and the shard each would have among 41."""
    docs = read_named(spark, data_dir, "documents")
    placed = docs.select(
        "doc_id", (_bytes("text") + 16).alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        shards.shard_of("doc_id", [1.0] * SHARDS).alias("shard"),
        shards.shard_of("doc_id", [1.0] * (SHARDS + 1)).alias("grown_shard"))
    return shards.with_slots(placed).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def with_domain(docs: DataFrame) -> DataFrame:
    return docs.withColumn("domain", F.when(F.col("source").isin(*CRAWLS), "web").otherwise("curated"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a mixture of domains, languages and sources, with each one's words and epoch."""
    docs = with_domain(read_named(spark, data_dir, "documents"))
    words = F.regexp_count("text", F.lit(r"\S+"))
    return mixture.mix_sources(docs.select("doc_id", "domain", "lang", "source", words.alias("n_words")), "doc_id",
                               F.col("n_words"), ["domain", "lang", "source"], MIXTURE)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context of 512 tokens."""
    docs = read_named(spark, data_dir, "documents").select("doc_id", _bytes("text").alias("n_bytes"), "text")
    counted = token_counts.count_tokens(docs, _tokenizer("byte_bpe_50k.json", tokenizer_dir))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90 % alike."""
    found = shingle_join.similar_texts(read_named(spark, data_dir, "documents"), words=3, least=90)
    return found.withColumnRenamed("component", "component_id")


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings of one label with a cosine of at least 0.98."""
    return cap_filters.near_vectors(read_named(spark, data_dir, "embeddings"), 0.98)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read these back, and list each page's record."""
    path = run_dir(spark, "archives")
    warc.write_archives(read_named(spark, data_dir, "pages"), path)

    def page(column: str) -> Column:
        return F.regexp_extract(column, r"page:(-?\d+)", 1).try_cast("bigint")

    records = warc.read_archives(spark, path).where(F.col("record_type").isNotNull())
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"))


def nearest_products(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five embeddings with the highest integer inner products for every fiftieth embedding."""
    return top_products.top_products(read_named(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k)


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words occur together most rather than apart."""
    return collocations.collocations(read_named(spark, data_dir, "documents"))


def graph_neighbours(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The twenty nearest embeddings found for every twentieth embedding."""
    return neighbour_graphs.near_neighbours(read_named(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k)


def held_out(key: str) -> Column:
    """The third of the rows whose labels are never learnt from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from two thirds of the labels."""
    docs = read_named(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, read_named(spark, data_dir, "labels").where(~held_out("doc_id")))
    scored = toxicity.toxicity(docs, model)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def private_document_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: pattern matches by kind and their digest, and all spans found."""
    docs = read_named(spark, data_dir, "documents").select("doc_id", "text")
    found = private_data.with_private_data(docs, private_data.train(docs))
    base = F.filter("private", lambda s: s["base"])
    counts = [_count(base, kind).alias(f"n_{kind}") for kind in private_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.col("private")).alias("spans"), (F.size("private") - F.size(base)).alias("n_added"))


ship_by_value(__name__)
