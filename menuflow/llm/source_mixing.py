"""Training mixtures: how much of which source, block by block.

Every source is cut into blocks of nearly equal length. The Sainte-Laguë method gives the
places of all shards to the sources: the next place always goes to the source with the highest
quotient ``want / (2 held + 1)``. Each shard so gets whole numbers of blocks that follow the
targets closely, and a longer mixture only adds blocks to a shorter one. Which blocks of a
source are taken is then a seeded random choice; a source that must give more than it has
gives all its blocks once and some of them again.

Everything per document is DataFrame work. Positions in a source come from running sums in
many small groups, so a source that holds most of the corpus is spread like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from menuflow.llm.sharding import shuffled_number

WEIGHTS = (5, 2, 1)  # of the sources in order, repeating
SHARE = Fraction(3, 2)  # words of the mixture for each word of the corpus
EPOCHS = 2  # times that a block may be taken
BLOCK_WORDS = 128
SHARDS = 40
# Groups per source that running sums are made in.
GROUPS = 4096
# Texts whose words are counted together.
TEXTS = 500

BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def word_counts(texts: pa.Array) -> pa.Array:
    """Words of each text, divided by ASCII white space; null and empty texts have none."""

    def parts() -> Iterator[np.ndarray]:
        for start in range(0, len(texts), TEXTS):
            some = texts.slice(start, TEXTS).fill_null("").cast(pa.large_binary())
            ends = np.frombuffer(some.buffers()[1], np.int64)[some.offset : some.offset + len(some) + 1]
            counts, full = np.zeros(len(some), np.int64), np.flatnonzero(np.diff(ends))
            if len(full):
                blank = BLANK[np.frombuffer(some.buffers()[2], np.uint8)[ends[0] : ends[-1]]]
                begins, firsts = ~blank, ends[full] - ends[0]
                begins[1:] &= blank[:-1]
                begins[firsts] = ~blank[firsts]
                counts[full] = np.add.reduceat(begins, firsts, dtype=np.int64)
            yield counts

    return pa.array(np.concatenate([np.zeros(0, np.int64), *parts()]))


def target_words(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, share: Fraction = SHARE, epochs: int = EPOCHS) -> list[Fraction]:
    """Words wanted of each source: shares by weight, none above ``epochs`` times its size.

    What a source cannot give is shared among the others by weight, until all fit.
    """
    weight = [Fraction(weights[i % len(weights)]) for i in range(len(sizes))]
    left, open_sources, targets = share * sum(sizes), set(range(len(sizes))), [Fraction(0)] * len(sizes)
    while open_sources:
        unit = left / sum(weight[i] for i in open_sources)
        full = {i for i in open_sources if weight[i] * unit > epochs * sizes[i]}
        for i in full or open_sources:
            targets[i] = Fraction(epochs * sizes[i]) if full else weight[i] * unit
        left -= sum(targets[i] for i in full)
        open_sources = open_sources - full if full else set()
    return targets


def apportion(wants: list[Fraction], places: int, most: list[int]) -> list[int]:
    """Whole numbers of places by highest quotients, equal ones to the earlier source; ``most`` bounds each source.

    Rounded shares are at most half a place per source away, so few single steps remain.
    """
    total = sum(wants)
    held = [min(int(w * places / total + Fraction(1, 2)), m) if total else 0 for w, m in zip(wants, most)]
    while sum(held) > places:
        last = min((i for i, h in enumerate(held) if h), key=lambda i: (wants[i] / (2 * held[i] - 1), -i))
        held[last] -= 1
    while sum(held) < places and (free := [i for i, h in enumerate(held) if h < most[i] and wants[i]]):
        held[max(free, key=lambda i: (wants[i] / (2 * held[i] + 1), -i))] += 1
    return held


def shard_quotas(wants: list[Fraction], blocks: list[int], shards: int, epochs: int = EPOCHS) -> list[list[int]]:
    """For each source, its places in the first 0, 1, ... ``shards`` shards together; shards have equal numbers of places."""
    places, most = round(sum(wants)), [epochs * b for b in blocks]
    columns = [apportion(wants, places * k // shards, most) for k in range(shards + 1)]
    return [list(row) for row in zip(*columns)]


def _positions(documents: DataFrame, seed: int) -> DataFrame:
    """Adds ``start``: where each document begins when the words of its source stand in a random order.

    ``documents`` has the number of its source, id and size, and columns that follow from the source.
    Equal rows are counted first and then stand side by side, so they cannot pile up in one task.
    """
    counted = documents.groupBy(*documents.columns).agg(F.count("*").alias("copies"))
    counted = counted.withColumns({"order": F.xxhash64(F.lit(seed), "id", "size"), "words": F.col("size") * F.col("copies")})
    counted = counted.withColumn("group", F.pmod(F.shiftright("order", 20), F.lit(GROUPS)))
    before = Window.partitionBy("number", "group").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = counted.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    earlier = Window.partitionBy("number").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    groups = counted.groupBy("number", "group").agg(F.sum("words").alias("words"))
    groups = groups.select("number", "group", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("first"))
    joined = placed.join(groups, ["number", "group"]).withColumn("copy", F.explode(F.expr("sequence(0L, copies - 1)")))
    return joined.select(*documents.columns, F.expr("first + before + copy * size").alias("start"))


def _pieces(seed: int, epochs: int) -> Column:
    """The taken word ranges of a document, as array<struct<shard, first, last>>; ``last`` is exclusive."""
    short, longer = F.expr("source_size div blocks"), F.expr("source_size % blocks")  # the first blocks are a word longer

    def block_pieces(block: Column) -> Column:
        begin, end = (b * short + F.least(b, longer) - F.col("start") for b in (block, block + 1))
        number = shuffled_number(block, F.col("blocks"), seed)
        places = F.transform(F.sequence(F.lit(0), F.lit(epochs - 1)), lambda t: number + t * F.col("blocks"))
        taken = F.filter(places, lambda p: p < F.element_at("quotas", -1))
        first, last = F.greatest(begin, F.lit(0)), F.least(end, "size")
        return F.transform(taken, lambda p: F.struct(shard_of(p).alias("shard"), first.alias("first"), last.alias("last")))

    def shard_of(place: Column) -> Column:
        return F.size(F.filter("quotas", lambda quota: quota <= place)) - 1

    def block_of(word: str) -> str:
        border = "(source_size % blocks) * (source_size div blocks + 1)"
        return f"if({word} < {border}, {word} div (source_size div blocks + 1), ({word} - source_size % blocks) div (source_size div blocks))"

    touched = F.expr(f"sequence({block_of('start')}, {block_of('(start + size - 1)')})")
    none = F.array().cast("array<struct<shard: int, first: bigint, last: bigint>>")
    return F.when(F.col("size") > 0, F.flatten(F.transform(touched, block_pieces))).otherwise(none)


def mix(
    documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: Fraction = SHARE, epochs: int = EPOCHS,
    block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 42,
) -> DataFrame:
    """(id, size, source, source_size, target, pieces) for every row of ``documents`` (id, source, size in words).

    ``pieces`` are the ranges of the document's words that the mixture takes, each with its shard;
    a range that is taken twice occurs twice. Sources get the repeating ``weights`` in the order of
    their code points, documents without a source last. The sources of a mixture are few: one
    row for each reaches the driver and is broadcast.

    Rows are told apart by their values, so reruns and other partitions give the same rows;
    equal rows get places of their own. Ids may be null. Documents without words take no part.
    """
    spark = documents.sparkSession
    totals = {r["source"]: r["size"] for r in documents.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    sizes = [totals[s] for s in names]
    targets, blocks = target_words(sizes, weights, share, epochs), [-(-s // block_words) for s in sizes]
    wants = [t * b / s if s else Fraction(0) for t, b, s in zip(targets, blocks, sizes)]
    rows = [(i, n, s, float(t), b, q) for i, (n, s, t, b, q) in enumerate(zip(names, sizes, targets, blocks, shard_quotas(wants, blocks, shards, epochs)))]
    sources = F.broadcast(spark.createDataFrame(rows, "number int, name string, source_size long, target double, blocks long, quotas array<long>"))
    numbered = documents.join(sources.select("number", "name"), F.col("source").eqNullSafe(F.col("name"))).select("number", "id", "size")
    placed = _positions(numbered, seed).join(sources, "number")
    return placed.select("id", "size", F.col("name").alias("source"), "source_size", "target", _pieces(seed, epochs).alias("pieces"))
