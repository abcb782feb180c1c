"""Corpus jobs over a folder of tables, with the settings they run with in production.

Tokenizer files are found in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwkeeper.llm.centroids import cluster_vectors
from dwkeeper.llm.embeddings import similar_vectors
from dwkeeper.llm.licenses import scan_licenses
from dwkeeper.llm.minhash import near_duplicates
from dwkeeper.llm.mixing import mix
from dwkeeper.llm.packing import pack
from dwkeeper.llm.pii import BASE_KINDS, KINDS, mask_personal_data
from dwkeeper.llm.quality import MEASURES, base_failed, judge, with_measures
from dwkeeper.llm.token_files import read_token_files, write_token_files
from dwkeeper.llm.toxicity import learn, score_toxicity
from dwkeeper.llm.warc import read_archives, write_archives
from dwkeeper.session import new_work_dir
from dwkeeper.sources.scratch import materialize
from dwkeeper.sources.tables import load_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(load_table(spark, tables_dir, "documents"), width=3, percent=85)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of personal data in each document."""
    found = mask_personal_data(load_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of_kinds(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    more = [F.size(of_kinds(k)).cast("long").alias(f"n_{k}") for k in KINDS if k not in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(of_kinds(*BASE_KINDS)), 256).alias("base_sha256"),
                        listed(F.col("pii_spans")).alias("spans"), *more)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of each document and whether to keep it."""
    documents = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    measured = materialize(with_measures(documents).drop("text"), "measures")
    return judge(measured).select("doc_id", *[f"measures.{m}" for m in MEASURES],
                                  base_failed(F.col("measures")).alias("base_failed"), "kept", "quality")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learned from three quarters of the labels and marked where held out."""
    documents = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labels = load_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", "toxic")
    scored = score_toxicity(documents, learn(documents.join(labels, "doc_id")))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives and list the records read back from them."""
    index = write_archives(load_table(spark, tables_dir, "pages"), new_work_dir(spark, "warc"))
    return read_archives(index, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with one label and a cosine of 0.98 or more."""
    return similar_vectors(load_table(spark, tables_dir, "embeddings"), least=0.98)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    packed = pack(load_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "sequence_length")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    mixed = mix(load_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "copies")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as compressed token files and list the documents read back from them."""
    index = write_token_files(load_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"),
                              new_work_dir(spark, "tokens"), end_id=2)
    return read_token_files(index).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                                          F.crc32("ids").alias("ids_crc32"))


def clustered_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of each embedding, its distance from the centroid, and how tight the clusters are."""
    assigned, centroids = cluster_vectors(load_table(spark, tables_dir, "embeddings"))
    assigned = materialize(assigned, "assigned")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).cast("long")).collect())
    known = [(k, v, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
             for k, v in inertia.items()]
    totals = spark.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that each document mentions, and where its fixed phrases stand."""
    scanned = scan_licenses(load_table(spark, tables_dir, "documents"))
    fixed = F.filter("licenses", lambda m: m["fixed"])

    def labels(mentions: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(mentions, lambda m: m["label"]))), ",")

    starts = F.transform(fixed, lambda m: m["start"])
    best = F.coalesce(F.array_max(F.transform("licenses", lambda m: m["score"])), F.lit(0.0))
    return scanned.select("doc_id", "n_words", F.size(fixed).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                          F.array_max(starts).alias("last_word"), labels(fixed).alias("base_labels"),
                          labels(F.col("licenses")).alias("labels"), best.alias("score"))
