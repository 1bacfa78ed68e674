"""Ranked search over whole texts with range-maximum tables on posting lists.

The index cuts the documents into segments. A segment holds its documents in the order of
their ids and, for every term, the list of those that contain it. A search gives each of a query's
lists a sparse table, which tells the highest impact between any two documents in constant
time. The sum of these maxima bounds the score of every document in an interval.

Intervals are searched best bound first. An interval is split at the document where its
strongest term has its highest impact; one document alone is an interval whose bound is its
score. The search ends when no interval can reach the best ``k`` documents found, so results are exact.

All arithmetic is in whole numbers. Segments are searched independently, for a block of queries
at a time, and pass on their best ``k`` documents per query.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from menuflow.llm.texts import byte_texts
from menuflow.session import checkpoint_root

# Digits, letters (lower-cased) and everything beyond ASCII stay; the rest separates terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
SEGMENT_TERMS = 2_000_000
QUERY_BLOCK = 256
# Intervals split at a time, and the length from which all documents of one are scored.
FRONTIER = 64
SHORT = 16

INDEX = "ids array<long>, lengths array<long>, terms array<string>, frequencies array<int>, documents binary, counts binary"


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


class _Numbers(dict):
    """Numbers for terms, in the order in which they are met."""

    def __missing__(self, term: bytes) -> int:
        self[term] = number = len(self)
        return number


def _segment(ids: list[int | None], lengths: list[int], words: np.ndarray, terms: list[bytes]) -> pa.RecordBatch:
    """One index row from the documents' ids, their lengths in terms, and the numbers of all these terms."""
    in_order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0))
    place = np.empty(len(ids), np.int64)
    place[in_order] = np.arange(len(ids))
    postings, counts = np.unique(words * len(ids) + np.repeat(place, lengths), return_counts=True)
    frequencies = np.bincount(postings // len(ids), minlength=len(terms))
    columns = [
        pa.array([[ids[i] for i in in_order]], pa.list_(pa.int64())),
        pa.array([[lengths[i] for i in in_order]], pa.list_(pa.int64())),
        pa.ListArray.from_arrays(pa.array([0, len(terms)], pa.int32()), pa.array(terms, pa.binary()).cast(pa.string())),
        pa.ListArray.from_arrays(pa.array([0, len(terms)], pa.int32()), pa.array(frequencies, pa.int32())),
        pa.array([(postings % len(ids)).astype(np.int32).tobytes()], pa.binary()),
        pa.array([counts.astype(np.int32).tobytes()], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["ids", "lengths", "terms", "frequencies", "documents", "counts"])


def _index_batches(batches: Iterator[pa.RecordBatch], segment_terms: int) -> Iterator[pa.RecordBatch]:
    numbers, ids, lengths, words, total = _Numbers(), [], [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), byte_texts(batch.column(1))):
            terms = terms_of(text)
            if terms:  # the others cannot be found and do not count
                ids.append(doc_id)
                lengths.append(len(terms))
                words.append(np.fromiter(map(numbers.__getitem__, terms), np.int64, len(terms)))
                total += len(terms)
            if total >= segment_terms:
                yield _segment(ids, lengths, np.concatenate(words), list(numbers))
                numbers, ids, lengths, words, total = _Numbers(), [], [], [], 0
    if ids:
        yield _segment(ids, lengths, np.concatenate(words), list(numbers))


def write_index(documents: DataFrame, folder: str, segment_terms: int = SEGMENT_TERMS) -> None:
    """Index the rows of ``documents``: an integer id, then a text. ``folder`` must be on storage that executors share.

    A segment is closed once it has ``segment_terms`` terms, repeats included.
    Null and empty texts, and those without a letter or digit, are left out. Ids may repeat or be null.
    """
    documents.mapInArrow(lambda batches: _index_batches(batches, segment_terms), INDEX).write.parquet(folder)


def _weighted_queries(spark: SparkSession, queries: DataFrame, folder: str) -> DataFrame:
    """(queries, documents, terms): blocks of queries with the weights of their terms, and the totals of the index."""
    index = spark.read.parquet(folder)
    sizes = index.agg(
        F.coalesce(F.sum(F.size("ids")), F.lit(0)).cast("long").alias("documents"),
        F.coalesce(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)), F.lit(0)).alias("terms"),
    )
    documents, terms = sizes.first()
    split = F.arrow_udf(lambda texts: pa.array([[w.decode() for w in terms_of(t)] for t in byte_texts(texts)], pa.list_(pa.string())), "array<string>")
    words = queries.select("query", F.explode(split("text")).alias("term")).groupBy("query", "term").agg(F.count("*").alias("repeats"))
    found = index.select(F.explode(F.arrays_zip("terms", "frequencies")).alias("t")).select(F.col("t.terms").alias("term"), "t.frequencies")
    found = found.join(words.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("frequencies").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.col("df") + 1)))
    weighted = words.join(found, "term").select("query", F.struct("term", (weight * F.col("repeats")).alias("weight")).alias("term"))
    per_query = weighted.groupBy("query").agg(F.collect_list("term").alias("terms"))
    blocks = per_query.groupBy(F.floor(F.col("query") / QUERY_BLOCK).alias("block")).agg(F.collect_list(F.struct("query", "terms")).alias("queries"))
    return blocks.select("queries", F.lit(documents).alias("all_documents"), F.lit(terms).alias("all_terms"))


class _Maxima:
    """Sparse tables over the posting lists of one query, for sums of range maxima between documents."""

    def __init__(self, lists: list[tuple[np.ndarray, np.ndarray]], documents: int) -> None:
        """``lists`` holds the documents of each term and their weighted impacts."""
        self.documents = documents
        sizes = np.array([len(d) for d, _ in lists])
        offsets = np.cumsum(sizes) - sizes
        before = np.zeros((len(lists), documents + 1), np.int32)
        for row, (places, _) in zip(before, lists):
            row[places + 1] = 1
        self.before = np.cumsum(before, axis=1, out=before) + offsets[:, None].astype(np.int32)
        # A maximum carries its document in the lower digits.
        level = np.concatenate([i * documents + d for d, i in lists])
        self.levels = [level]
        for k in range(int(sizes.max()).bit_length() - 1):
            half = 1 << k
            level = level.copy()
            np.maximum(level[:-half], self.levels[-1][half:], out=level[:-half])
            self.levels.append(level)
        self.table = np.stack(self.levels)

    def bounds(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For intervals of documents: the summed maxima, and the document of the largest maximum."""
        first, last = self.before[:, low], self.before[:, high]
        length = last - first
        level = np.frexp(np.maximum(length, 1).astype(np.float32))[1] - 1
        best = np.maximum(self.table[level, np.minimum(first, self.table.shape[1] - 1)], self.table[level, np.maximum(last - (1 << level), 0)])
        best = np.where(length > 0, best, 0)
        return (best // self.documents).sum(axis=0), best.max(axis=0) % self.documents


def best_documents(maxima: _Maxima, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``k`` best documents with a score above 0, equal ones by place."""
    places, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    low, high = np.array([0]), np.array([maxima.documents])
    bound, strongest = maxima.bounds(low, high)
    while len(low):
        if len(places) == k:  # an equal score counts only for an earlier document
            open_still = (bound > scores[-1]) | ((bound == scores[-1]) & (low < places[-1]))
        else:
            open_still = bound > 0
        low, high, bound, strongest = (x[open_still] for x in (low, high, bound, strongest))
        chosen = np.zeros(len(low), bool)
        chosen[np.argpartition(-bound, FRONTIER)[:FRONTIER] if len(low) > FRONTIER else slice(None)] = True
        short = chosen & (high - low <= SHORT)
        split = chosen & ~short
        singles = [np.arange(a, b) for a, b in zip(low[short].tolist(), high[short].tolist())]
        alone = np.concatenate([strongest[split], *singles])
        sides = np.concatenate([low[split], strongest[split] + 1]), np.concatenate([strongest[split], high[split]])
        full = sides[0] < sides[1]
        new_low, new_high = np.concatenate([alone, sides[0][full]]), np.concatenate([alone + 1, sides[1][full]])
        if not len(new_low):
            break
        new_bound, new_strongest = maxima.bounds(new_low, new_high)
        places, scores = np.concatenate([places, alone]), np.concatenate([scores, new_bound[: len(alone)]])
        order = np.lexsort((places, -scores))[:k]
        order = order[scores[order] > 0]
        places, scores = places[order], scores[order]
        rest = slice(len(alone), None)
        low, high, bound, strongest = (
            np.concatenate([old[~chosen], new[rest]])
            for old, new in ((low, new_low), (high, new_high), (bound, new_bound), (strongest, new_strongest))
        )
    return places, scores


def _search_segment(segment: dict, queries: list[dict], k: int) -> Iterator[tuple[int, int | None, int]]:
    """(query, id, score) for the best documents of one segment."""
    ids, n = segment["ids"], len(segment["ids"])
    documents, counts = (np.frombuffer(segment[c], np.int32).astype(np.int64) for c in ("documents", "counts"))
    total, average = segment["all_documents"], segment["all_terms"]
    norms = np.array([25 + 75 * length * total // average for length in segment["lengths"]], np.int64)
    impacts = 1_000_000_000 * counts // (1000 * counts + 8 * norms[documents])
    ends = np.cumsum(segment["frequencies"])
    wanted = pa.array({t["term"] for q in queries for t in q["terms"]}, pa.string())
    places = pc.index_in(wanted, value_set=segment["terms"])
    place = {t: p for t, p in zip(wanted.to_pylist(), places.to_pylist()) if p is not None}
    for query in queries:
        lists = []
        for term in query["terms"]:
            if (at := place.get(term["term"])) is not None and term["weight"]:
                some = slice(ends[at - 1] if at else 0, ends[at])
                lists.append((documents[some], term["weight"] * impacts[some]))
        if lists:
            found, scores = best_documents(_Maxima(lists, n), k)
            yield from zip(repeat(query["query"]), (ids[p] for p in found.tolist()), scores.tolist())


def search(spark: SparkSession, folder: str, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query, rank, id, score): the ``k`` best documents of an index for every query, fewer if fewer match.

    ``queries`` has a number that is unique among them (``query``) and a ``text``. Equal scores are
    ranked by id, null ids last. Queries without a term of the index have no rows.
    """
    blocks = f"{folder}-queries-{uuid.uuid4().hex[:12]}"
    _weighted_queries(spark, queries, folder).write.parquet(blocks)
    # Every segment meets every block of queries; Spark broadcasts the blocks only if their files are small.
    pairs = spark.read.parquet(folder).crossJoin(spark.read.parquet(blocks))

    def search_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                segment = {c: batch[c][i].as_py() for c in ("ids", "lengths", "documents", "counts", "all_documents", "all_terms")}
                segment |= {"terms": batch["terms"][i].values, "frequencies": batch["frequencies"][i].values.to_numpy()}
                rows = list(_search_segment(segment, batch["queries"][i].as_py(), k))
                columns = [pa.array(list(c), pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 3
                yield pa.RecordBatch.from_arrays(columns, names=["query", "id", "score"])

    found = pairs.mapInArrow(search_all, "query long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id")))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "rank", "id", "score")


def new_index_folder(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark)}/lexical-index-{uuid.uuid4().hex[:12]}"
