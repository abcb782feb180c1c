"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. ``run`` writes them to the shared
work folder in between, so a lost executor repeats part of one stage at most. All stages but the
last return ``COLUMNS``; other columns are left out, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwkeeper.llm.jobs import tokenizer_file
from dwkeeper.llm.minhash import near_duplicates
from dwkeeper.llm.mixing import mix, repeat_copies
from dwkeeper.llm.packing import pack
from dwkeeper.llm.pii import mask_personal_data
from dwkeeper.llm.quality import judge, with_measures
from dwkeeper.sources.scratch import materialize
from dwkeeper.sources.tables import load_table


COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return judge(materialize(with_measures(docs.select(COLUMNS)), "measures")).where("kept").select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id.

    Ids may be missing or shared by different documents, so a row is known by its content as well.
    """
    row = F.concat_ws(" ", F.when(F.col("doc_id").isNull(), "none").otherwise(F.lpad(
        (F.col("doc_id").cast("decimal(20,0)") + F.lit(str(1 << 63)).cast("decimal(20,0)")).cast("string"), 20, "0")),
        F.md5("text"), F.hex(F.xxhash64("lang", "source", "n_chars")))
    docs = docs.select(*COLUMNS, row.alias("row"))
    kept = near_duplicates(docs.select(F.col("row").alias("doc_id"), "text")).where("kept").select(
        F.col("doc_id").alias("row")).distinct()
    return docs.join(kept, "row", "left_semi").dropDuplicates(["row"]).select(COLUMNS)


def mask_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind in angle brackets."""
    return mask_personal_data(docs.select(COLUMNS)).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents until each source has its share of words."""
    return repeat_copies(mix(docs.select(COLUMNS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens, similar ones side by side."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)


STAGES = [("quality", keep_good), ("near-duplicates", drop_near_duplicates), ("personal data", mask_pii),
          ("mix", mix_sources), ("pack", pack_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
