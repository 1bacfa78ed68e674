"""A corpus prepared for training, in five stages over the documents table.

Every stage takes all rows that its predecessor kept and is written before the next one
starts, so a failed run loses one stage at most. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menuflow.llm import decontamination, jobs, personal_data, piece_codec, simhash, toxicity
from menuflow.session import checkpoint_root
from menuflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(docs, model)["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.one_per_group(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return docs.where(F.size(decontamination.benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))) == 0)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    masked = personal_data.private_spans(docs).withColumn("row", F.col("row").withField("text", personal_data.sanitised()))
    length = F.length("row.text").cast(docs.schema["n_chars"].dataType)
    return masked.select(F.col("row").withField("n_chars", length).alias("row")).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, ready for training: (doc_id, lang, source, n_tokens, ids, lossless).

    ``lossless`` tells whether the ids decode to the text again.
    """
    coded = piece_codec.encode_and_decode(spark, F.col("text"), jobs.tokenizer_file(jobs.PIECE_MODEL))
    encoded = docs.select("doc_id", "lang", "source", "text", coded.alias("c"))
    same = F.col("c.decoded") == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", "lang", "source", F.size("c.ids").alias("n_tokens"), "c.ids", same.alias("lossless"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
