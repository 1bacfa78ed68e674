"""Documents that contain benchmark items, whole or with their parts reordered.

Documents and items are joined on seeds: runs of five words that both contain, found by a
running Karp-Rabin hash. For each pair that shares a seed, greedy string tiling repeatedly
marks the longest match that overlaps no earlier one, until no run of five unmarked
words is left. A document is contaminated by an item when the tiles cover enough of
the item's words. Order does not matter to tiles, so shuffled sentences are still caught.

The benchmark is a set of queries against all documents. It is read in blocks of bounded
size; each block is broadcast and every whole text is compared with it where it lies.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menuflow.llm.texts import byte_texts

SEED_WORDS = 5
# Share of an item's words that tiles must cover.
COVERAGE = 0.6
# Characters of benchmark text that are broadcast together; one longer item is a block of its own.
BLOCK_CHARACTERS = 4_000_000

WORD = re.compile(r"\w+")
BASE = np.uint64(0x9E3779B97F4A7C15)  # an odd multiplier for the running hash
MATCHES = "array<struct<item_id: bigint, coverage: double, tiles: int>>"


def running_hashes(words: np.ndarray) -> np.ndarray:
    """The Karp-Rabin hash of every run of ``SEED_WORDS`` word numbers."""
    count = max(0, len(words) - SEED_WORDS + 1)
    hashes, numbers = np.zeros(count, np.uint64), words.astype(np.uint64)
    for k in range(SEED_WORDS):
        hashes = hashes * BASE + numbers[k : k + count]
    return hashes


def greedy_tiles(item: np.ndarray, text: np.ndarray, item_at: np.ndarray, text_at: np.ndarray) -> list[tuple[int, int, int]]:
    """(place in item, place in text, length) of each tile, longest first; ties go to the earliest place.

    ``item_at`` and ``text_at`` are the places of all shared seeds.
    """
    order = np.lexsort((item_at, text_at - item_at))
    item_at, text_at, tiles = item_at[order], text_at[order], []
    while len(item_at):
        # Seeds at consecutive places on one diagonal are one longer match.
        new_run = np.ones(len(item_at), bool)
        new_run[1:] = (np.diff(text_at - item_at) != 0) | (np.diff(item_at) != 1)
        starts = np.flatnonzero(new_run)
        lengths = np.diff(np.append(starts, len(item_at))) + SEED_WORDS - 1
        longest = starts[lengths == lengths.max()]
        first = longest[np.lexsort((text_at[longest], item_at[longest]))[0]]
        i, j, length = int(item_at[first]), int(text_at[first]), int(lengths.max())
        if np.array_equal(item[i : i + length], text[j : j + length]):
            tiles.append((i, j, length))
            free = (item_at <= i - SEED_WORDS) | (item_at >= i + length)
            free &= (text_at <= j - SEED_WORDS) | (text_at >= j + length)
        else:  # two different runs with one hash
            free = np.arange(len(item_at)) != first
        item_at, text_at = item_at[free], text_at[free]
    return tiles


class BenchmarkBlock:
    """Some benchmark items, with their words numbered and their seeds hashed."""

    def __init__(self, items: list[tuple[int | None, str]], coverage: float) -> None:
        self.numbers: dict[str, int] = {}
        self.item_ids, self.items, self.coverage = [], [], coverage
        self.seeds: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for item_id, text in items:
            words = WORD.findall(text.lower())
            numbers = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], np.int64)
            for at, seed in enumerate(running_hashes(numbers).tolist()):
                self.seeds[seed].append((len(self.items), at))
            self.item_ids.append(item_id)
            self.items.append(numbers)
        self.sorted_seeds = np.array(sorted(self.seeds), np.uint64)

    def matches(self, text: str) -> list[tuple[int | None, float, int]]:
        """(item_id, coverage, tiles) of every item that the text covers well enough."""
        words = WORD.findall(text.lower())
        numbers = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))
        if len(words) < SEED_WORDS or not len(self.sorted_seeds):
            return []
        known = np.convolve(numbers > 0, np.ones(SEED_WORDS, np.int64), "valid") == SEED_WORDS
        places = np.flatnonzero(known)
        hashes = running_hashes(numbers)[places]
        nearest = np.minimum(np.searchsorted(self.sorted_seeds, hashes), len(self.sorted_seeds) - 1)
        shared = self.sorted_seeds[nearest] == hashes
        pairs: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for place, seed in zip(places[shared].tolist(), hashes[shared].tolist()):
            for item, at in self.seeds[seed]:
                pairs[item].append((at, place))
        found = []
        for item, seeds in pairs.items():
            words_of_item = self.items[item]
            if len({at for at, _ in seeds}) + (SEED_WORDS - 1) * len(seeds) < self.coverage * len(words_of_item):
                continue  # even apart from each other, these seeds cannot cover enough
            tiles = greedy_tiles(words_of_item, numbers, *np.array(seeds, np.int64).T)
            covered = sum(length for _, _, length in tiles) / len(words_of_item)
            if covered >= self.coverage:
                found.append((self.item_ids[item], covered, len(tiles)))
        return found


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    block, size = [], 0
    for item_id, text in benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        if block and size + len(text) > BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    yield block


def _block_matches(documents: DataFrame, items: list[tuple[int | None, str]], coverage: float) -> Column:
    block = documents.sparkSession.sparkContext.broadcast(BenchmarkBlock(items, coverage))

    def of_batch(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.int32())]))
        found = (block.value.matches(t.decode("utf-8", "replace")) for t in byte_texts(texts))
        return pa.array([[{"item_id": i, "coverage": c, "tiles": n} for i, c, n in f] for f in found], kind)

    return F.arrow_udf(of_batch, MATCHES)(F.col("text"))


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> Column:
    """A column for ``documents``: the items that each text contains, as array<struct<item_id, coverage, tiles>>.

    ``benchmark`` has item_id and text. Items under five words have no seed and match
    nothing; null and empty texts contain nothing; repeated items are all reported.
    """
    found = [_block_matches(documents, items, coverage) for items in _blocks(benchmark)]
    return reduce(lambda a, b: F.concat(a, b), found)


def contaminated(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """(doc_id, item_id, coverage, tiles): one row per document and item that it contains."""
    matches = benchmark_matches(documents, benchmark, coverage)
    return documents.select("doc_id", F.explode(matches).alias("m")).select("doc_id", "m.*")
