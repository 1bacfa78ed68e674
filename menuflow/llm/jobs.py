"""The corpus operators applied to the tables of a data folder.

Each job takes a SparkSession and the folder that holds ``documents``, ``pages``,
``embeddings``, ``benchmark`` and ``labels`` as Parquet tables, and returns a DataFrame with a row per
document or page unless its text says otherwise. Tokenizer files are read from the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from menuflow.llm import (
    decontamination,
    language_model,
    lexical_search,
    line_frequency,
    personal_data,
    piece_codec,
    sharding,
    simhash,
    source_mixing,
    token_counts,
    toxicity,
    vector_codes,
    warc,
)
from menuflow.session import checkpoint_root
from menuflow.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
# A context window: longer documents have to be split for training.
TOKEN_LIMIT = 2048
SHARDS = 40


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def id_remainder(divisor: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``divisor``."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % divisor


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit): size of each text in bytes and tokens."""
    text = F.coalesce("text", F.lit(""))
    tokens = token_counts.token_count(spark, F.col("text"), tokenizer_file(WORD_TOKENIZER).decode())
    counted = read_table(spark, root, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokens.alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def score_language(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of each text under a model trained on nine tenths of the documents.

    One of the nine training tenths also chooses the model's mixture weights.
    """
    documents = read_table(spark, root, "documents")
    model = language_model.train(
        documents.where(id_remainder(10) != 0).select("text", (id_remainder(10) == 1).alias("held"))
    )
    return language_model.score_texts(documents.select("doc_id", (id_remainder(10) == 0).alias("held_out"), "text"), model)


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, fingerprint, component_id): near-duplicate groups by SimHash of three-word shingles."""
    groups = simhash.near_duplicate_groups(read_table(spark, root, "documents"), shingle_words=3, max_distance=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document in a reproducible global shuffle, shards equal in rows."""
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = sharding.shard_rows(documents, SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of each document, and whether it is kept.

    A document fails with under 50 words, with over half of its words in repeated three-word
    windows, or when lines that its source repeats make up most of it.
    """
    verdicts = line_frequency.line_verdicts(read_table(spark, root, "documents"), host="source")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return verdicts.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & ~F.col("depleted")).alias("kept"),
        "removed_words",
    )


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, item_id, coverage, tiles): one row per document and benchmark item that it contains."""
    return decontamination.contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives on the shared storage and list the records read back from them."""
    folder = warc.new_archive_folder(checkpoint_root(spark))
    archives = warc.write_archives(warc.with_record_types(read_table(spark, root, "pages")), folder)
    page = "try_cast(substring({}, 10) AS bigint)"  # what follows urn:page:
    return warc.read_archives(archives, folder).select(
        F.expr(page.format("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.expr(page.format("refers_to")).alias("refers_to"),
    )


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, held_out, score, predicted, passages): how likely each text is toxic, and where.

    The model is fitted on labelled documents of four folds in five.
    """
    documents = read_table(spark, root, "documents")
    model = toxicity.fit(documents, read_table(spark, root, "labels").where(id_remainder(5) != 0))
    scored = documents.select("doc_id", (id_remainder(5) == 0).alias("held_out"), toxicity.toxicity(documents, model).alias("t"))
    return scored.select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"), "t.passages")


def encode_pieces(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): digests of each text's ids and of their decoding."""
    coded = piece_codec.encode_and_decode(spark, F.col("text"), tokenizer_file(PIECE_MODEL))
    return read_table(spark, root, "documents").select("doc_id", coded.alias("c")).select(
        "doc_id",
        F.size("c.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("c.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("c.decoded", 256).alias("decoded_sha256"),
    )


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the personal data in each text: protected values, then disclosing terms."""
    found = personal_data.private_spans(read_table(spark, root, "documents").select("doc_id", "text"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != personal_data.TERM)
    return found.select(
        "row.doc_id", *(count(kind) for kind in personal_data.PATTERNS), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans")
    )


def compress_vectors(spark: SparkSession, root: str) -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256): four bytes for each vector, and what they lose.

    ``label_error`` adds up the errors of all vectors with the same label.
    """
    vectors = read_table(spark, root, "embeddings").select("vec_id", "label", "embedding")
    coded, codebooks = vector_codes.compress(vectors, vector="embedding", order_by="vec_id")
    digits = F.array_join(F.transform("code", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0"))), "")
    rows = coded.select("row.vec_id", "row.label", digits.alias("code"), "error").checkpoint()
    labels = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return rows.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebooks_digest(codebooks)).alias("codebooks_sha256")
    )


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, size, source_size, target, taken): how many words of each document a weighted mixture takes."""
    words = F.arrow_udf(source_mixing.word_counts, "long")(F.col("text"))
    documents = read_table(spark, root, "documents").select(F.col("doc_id").alias("id"), "source", words.alias("size"))
    checkpoint_root(spark)
    mixed = source_mixing.mix(documents.checkpoint())
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda total, piece: total + piece["last"] - piece["first"])
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"))


def search_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """(item_id, rank, doc_id, score): the ten documents that match each benchmark item best."""
    folder = lexical_search.new_index_folder(spark)
    lexical_search.write_index(read_table(spark, root, "documents").select("doc_id", "text"), folder)
    items = read_table(spark, root, "benchmark").select("item_id", "text").withColumn("query", F.monotonically_increasing_id()).checkpoint()
    found = lexical_search.search(spark, folder, items.select("query", "text"))
    return found.join(items, "query").select("item_id", "rank", F.col("id").alias("doc_id"), "score")
