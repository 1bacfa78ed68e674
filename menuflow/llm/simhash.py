"""Near-duplicate documents by 64-bit SimHash fingerprints and covering-code anchors.

Two fingerprints link when they differ in at most ``max_distance`` (up to 3) bits.
Then one of their 32-bit halves differs in at most one bit. For each half, the anchors
are the words of a covering code of radius 1: the perfect Hamming code on 31 bits, with
the last bit free. Every half lies within distance 1 of its home anchor, so a half that
differs from it in one bit lies within 1 + 1 of the same anchor. Each distinct
fingerprint is replicated to all anchors within that distance, 17 at most per half, and
compared only with the fingerprints at home there. No link is missed, whatever the data.

Copies share a fingerprint and are folded into one row before any comparison.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from menuflow.llm.components import connected_components
from menuflow.llm.texts import byte_texts
from menuflow.session import checkpoint_root

SEED = 42
# Bits of a half whose position number (1 to 31) has bit k set; their parities give the Hamming syndrome.
PARITY_MASKS = [sum(1 << i for i in range(1, 32) if i >> k & 1) for k in range(5)]
# Hashes whose bits are counted together; bounds the memory for very long texts.
HASH_BLOCK = 1 << 16
# A fingerprint is hot when it has more than one in this many of all rows.
MOST_HOT = 10_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of one text, as a signed 64-bit integer."""
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, count = iter([b" ".join(words)]), 1
    else:
        count = len(words) - shingle_words + 1
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    hashes, ones = map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.zeros(64, np.int64)
    for start in range(0, count, HASH_BLOCK):
        block = np.fromiter(hashes, np.dtype(">u8"), min(HASH_BLOCK, count - start))
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprints over word shingles, A-Z lower-cased; a bit is set if over half the shingle hashes set it.

    Texts with fewer words are one shingle; null, empty and blank texts have fingerprint 0.
    """

    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle_words) for t in byte_texts(texts)], pa.int64())

    return F.arrow_udf(of_batch, "long")(text)


def _home_anchor(half: Column) -> tuple[Column, Column]:
    """The nearest code word of a 32-bit half, and the syndrome: the position of the differing bit, or 0."""
    parities = [F.shiftleft(F.bit_count(half.bitwiseAND(F.lit(m))) % 2, k) for k, m in enumerate(PARITY_MASKS)]
    syndrome = sum(parities[1:], parities[0])
    return syndrome, F.expr("half ^ if(syndrome = 0, 0L, shiftleft(1L, syndrome))")


def anchored(fingerprints: DataFrame) -> DataFrame:
    """One row per fingerprint and half: (fp, part, half, syndrome, home)."""
    halves = fingerprints.select(
        "fp", F.posexplode(F.array(F.expr("fp & 4294967295L"), F.expr("shiftrightunsigned(fp, 32)"))).alias("part", "half")
    )
    syndrome, home = _home_anchor(F.col("half"))
    return halves.withColumn("syndrome", syndrome).withColumn("home", home)


def links(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """(a, b): every pair of different fingerprints that differ in at most ``max_distance`` bits, once.

    ``fingerprints`` has one row per distinct value of its column ``fp``.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("anchors cover distances from 0 to 3")
    rows = anchored(fingerprints)
    # Code words at distance 2 differ in two bits whose positions combine to the syndrome.
    others = """transform(filter(sequence(1, 31), i -> syndrome > 0 and i < (i ^ syndrome)),
                          i -> half ^ shiftleft(1L, i) ^ shiftleft(1L, i ^ syndrome))"""
    near = rows.select(F.col("fp").alias("b"), "part", F.explode(F.expr(f"concat(array(home, home ^ 1L), {others})")).alias("home"))
    at_home = rows.select(F.col("fp").alias("a"), "part", "home")
    # The first half reports the pairs that it is sure to find, the second one all others.
    first_half_near = F.bit_count(F.expr("(a ^ b) & 4294967295L")) <= 1
    return (
        at_home.join(near, ["part", "home"])
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.expr("a ^ b")) <= max_distance))
        .where((F.col("part") == 0) == first_half_near)
        .select("a", "b")
    )


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over links, the document's own
    included; it is null only where no document of the group has an id. Repeated rows
    stay. Only ids and fingerprints are shuffled, never texts.
    """
    checkpoint_root(documents.sparkSession)
    prints = documents.select("doc_id", simhash(F.col("text"), shingle_words).alias("fp")).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    linked = connected_components(links(distinct.select("fp"), max_distance))
    members = linked.union(linked.select("parent", "parent").distinct()).toDF("fp", "root").join(distinct, "fp")
    smallest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = members.join(smallest, "root").select("fp", "component_id")
    component = F.coalesce("component_id", "first_id").alias("component_id")
    groups = distinct.join(found, "fp", "left").select("fp", "copies", component).checkpoint()
    # Fingerprints with a large share of all rows would fill single tasks of a shuffle. There can be
    # no more than MOST_HOT of them, so they are broadcast.
    hot = F.col("copies") * MOST_HOT > prints.count()
    often = F.broadcast(groups.where(hot).drop("copies"))
    rest = prints.join(often, "fp", "left_anti").join(groups.where(~hot).drop("copies"), "fp")
    return prints.join(often, "fp").unionByName(rest).select("doc_id", F.col("fp").alias("fingerprint"), "component_id")


def one_per_group(documents: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The rows of ``documents`` that remain when each near-duplicate group keeps its smallest doc_id.

    All columns stay. A doc_id that occurs in several rows keeps one of them. Rows without
    an id cannot be told apart and stay.
    """
    groups = near_duplicate_groups(documents.select("doc_id", "text"), shingle_words, max_distance)
    keep = groups.where("doc_id = component_id").select("doc_id").distinct()
    identified = documents.where(F.col("doc_id").isNotNull()).join(keep, "doc_id", "left_semi")
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    rank = "_" + "_".join(documents.columns)  # a name that no column has
    first = identified.withColumn(rank, place).where(F.col(rank) == 1).select(*documents.columns)
    return first.unionByName(documents.where(F.col("doc_id").isNull()))
