"""Toxic passages as maximum-scoring segments of token log-odds.

1. Every token gets its log-odds of standing in a toxic rather than a clean text, with a
   Dirichlet prior that keeps rare tokens near zero, minus a small cost per token.
2. A linear-time scan finds all maximal-scoring segments of a text.
3. Under clean text the best segment score follows an extreme-value distribution. Its scale
   solves sum(p * exp(scale * score)) = 1 over clean tokens and its location is fitted to
   clean texts, so a segment's score becomes the number of equally good ones to expect
   by chance in a text of that length. Segments with few such rivals are significant.
4. The evidence of a text's significant segments is calibrated to a probability.

The model is fitted on a sample of labelled documents of bounded size; scoring reads whole
texts where they lie and shuffles nothing.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menuflow.llm.texts import byte_texts
from menuflow.session import checkpoint_root

# Labelled documents that the model is fitted on. They bound the number of its tokens as well.
SAMPLE_DOCUMENTS = 20_000
# Texts with a token below which a token says nothing, the prior's weight in tokens, and the cost of each token.
LEAST_COUNT = 5
PRIOR = 10.0
TOKEN_COST = 0.5
# Chance segments to expect in a clean text at which a segment still counts.
SIGNIFICANT = 0.05

WORD = re.compile(r"\w+")
RESULT = "score double, passages array<struct<start: int, end: int, expected: double>>"


def maximal_segments(places: list[int], scores: list[float], before: list[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments as (first, last, score), in linear time.

    Takes the tokens with positive scores: their places, scores, and the sum of all
    scores before each.
    """
    segments: list[tuple[int, int, float, float, int]] = []  # first, last, sum before, sum after, next lower segment
    for place, score, low in zip(places, scores, before):
        first, high = place, low + score
        lower = len(segments) - 1
        while True:
            while lower >= 0 and segments[lower][2] >= low:
                lower = segments[lower][4]
            if lower < 0 or segments[lower][3] >= high:
                break
            first, _, low, _, below = segments[lower]
            del segments[lower:]
            lower = below
        segments.append((first, place, low, high, lower))
    return [(first, last, high - low) for first, last, low, high, _ in segments]


class ToxicityModel:
    """Token scores with the extreme-value and calibration parameters."""

    def __init__(self, weights: dict[str, float]) -> None:
        self.weights = weights
        self.scale, self.location = 1.0, 0.0
        self.slope, self.intercept = 1.0, -4.0

    def segments(self, words: list[str]) -> list[tuple[int, int, float]]:
        scores = np.fromiter(map(self.weights.get, words, repeat(-TOKEN_COST)), np.float64, len(words))
        places = np.flatnonzero(scores > 0)
        before = np.cumsum(scores) - scores
        return maximal_segments(places.tolist(), scores[places].tolist(), before[places].tolist())

    def expected(self, score: float, length: int) -> float:
        """Segments at least this good to expect by chance in a clean text of ``length`` tokens."""
        return float(np.exp(np.clip(self.location + np.log(max(length, 1)) - self.scale * score, -60, 60)))

    def evidence(self, words: list[str]) -> tuple[float, list[tuple[int, int, float]]]:
        """The summed evidence of the significant segments, and these as (first, last, expected)."""
        found = [(a, b, self.expected(s, len(words))) for a, b, s in self.segments(words)]
        found = [f for f in found if f[2] <= SIGNIFICANT]
        return float(sum(-np.log(e) for _, _, e in found)), found

    def probability(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * np.log1p(evidence) + self.intercept, -30, 30))))

    def calibrate(self, texts: list[tuple[list[float], int, int]], clean_scores: np.ndarray, clean_counts: np.ndarray) -> None:
        """Fit scale, location, slope and intercept.

        ``texts`` holds each calibration text's segment scores, length and label; the clean
        arrays hold the distinct token scores and how often clean texts show them.
        """
        shares, low, high = clean_counts / max(clean_counts.sum(), 1), 0.0, 10.0
        for _ in range(60):
            self.scale = (low + high) / 2
            if float(shares @ np.exp(self.scale * clean_scores)) > 1:
                high = self.scale
            else:
                low = self.scale
        best = [self.scale * max(s, default=0.0) - np.log(max(n, 1)) for s, n, toxic in texts if not toxic]
        # Mean of a standard extreme-value variable: Euler's constant.
        self.location = float(np.mean(best) - 0.5772) if best else 0.0
        rows = []
        for scores, length, toxic in texts:
            rare = [e for e in (self.expected(s, length) for s in scores) if e <= SIGNIFICANT]
            rows.append((np.log1p(sum(-np.log(e) for e in rare)), toxic))
        self._fit_logistic(np.array(rows, float).reshape(-1, 2))

    def _fit_logistic(self, rows: np.ndarray) -> None:
        """Newton's method with a small ridge, so that separable data stays finite."""
        if not len(rows) or len(set(rows[:, 1])) < 2:
            return
        x, y, w = np.column_stack([rows[:, 0], np.ones(len(rows))]), rows[:, 1], np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x.T @ (y - p) - 0.1 * w
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
            w += np.clip(step, -2, 2)
            if abs(step).max() < 1e-8:
                break
        self.slope, self.intercept = max(float(w[0]), 0.0), float(w[1])


def words_of(text: bytes) -> list[str]:
    return WORD.findall(text.decode("utf-8", "replace").lower())


def _token_column(text: Column) -> Column:
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([words_of(t) for t in byte_texts(texts)], pa.list_(pa.string()))

    return F.arrow_udf(of_batch, "array<string>")(text)


def fit(documents: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Fit on up to ``sample_documents`` labelled documents, chosen by the hash of their ids.

    ``labels`` has doc_id and toxic (0 or 1); rows with nulls are ignored. Four fifths of the
    sample give the token scores, the rest calibrates. Without labels every text scores low.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    sample = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    order = F.xxhash64("doc_id", F.lit("toxicity"))
    sample = sample.orderBy(order, "doc_id", "toxic").limit(sample_documents)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    texts = texts.select("toxic", "text", (F.pmod(order, F.lit(5)) == 0).alias("calibrates")).checkpoint()

    # Every occurrence counts, as in scoring; a token must be in several different texts, so one text full of a rare word teaches nothing.
    different = texts.where(~F.col("calibrates")).select("toxic", "text").distinct()
    tokens = different.select("toxic", F.xxhash64("text").alias("source"), F.explode(_token_column(F.col("text"))).alias("token"))
    per_text = tokens.groupBy("token", "source", "toxic").count()
    counts = per_text.groupBy("token").agg(
        F.sum(F.col("toxic") * F.col("count")).alias("toxic"), F.sum("count").alias("count"), F.countDistinct("source").alias("texts")
    )
    totals = counts.agg(F.sum("toxic"), F.sum("count")).first()
    kept = counts.where(F.col("texts") >= LEAST_COUNT).orderBy("token").toPandas()
    toxic, count = kept["toxic"].to_numpy(float), kept["count"].to_numpy(float)
    share = min(max((totals[0] or 0) / max(totals[1] or 0, 1), 1e-6), 1 - 1e-6)
    odds = np.log((toxic + PRIOR * share) / share) - np.log((count - toxic + PRIOR * (1 - share)) / (1 - share))
    scores = odds - TOKEN_COST
    model = ToxicityModel(dict(zip(kept["token"], scores.tolist())))

    shared = spark.sparkContext.broadcast(model)

    def segment_scores(column: pa.Array) -> pa.Array:
        words = [words_of(t) for t in byte_texts(column)]
        rows = [{"scores": [s for _, _, s in shared.value.segments(w)], "length": len(w)} for w in words]
        return pa.array(rows, pa.struct([("scores", pa.list_(pa.float64())), ("length", pa.int64())]))

    found = F.arrow_udf(segment_scores, "scores array<double>, length bigint")(F.col("text"))
    rows = texts.where("calibrates").select(found.alias("s"), "toxic").select("s.scores", "s.length", "toxic").collect()
    rare = (totals[1] or 0) - (totals[0] or 0) - float((count - toxic).sum())
    model.calibrate(
        [(r.scores, r.length, r.toxic) for r in rows], np.append(scores, -TOKEN_COST), np.append(count - toxic + 0.5, max(rare, 0))
    )
    return model


def toxicity(documents: DataFrame, model: ToxicityModel) -> Column:
    """struct(score, passages) for the column ``text``: the probability of being toxic, and where it is.

    Passages are offsets in code points of the lower-cased text, with the number of equally
    good passages to expect by chance. Null and empty texts have none and score lowest.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(text: bytes) -> dict:
        evidence, found = shared.value.evidence(words_of(text))
        passages = []
        if found:
            spans = [m.span() for m in WORD.finditer(text.decode("utf-8", "replace").lower())]
            passages = [{"start": spans[a][0], "end": spans[b][1], "expected": e} for a, b, e in found]
        return {"score": shared.value.probability(evidence), "passages": passages}

    def of_batch(texts: pa.Array) -> pa.Array:
        passage = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("expected", pa.float64())])
        return pa.array([score(t) for t in byte_texts(texts)], pa.struct([("score", pa.float64()), ("passages", pa.list_(passage))]))

    return F.arrow_udf(of_batch, RESULT)(F.col("text"))
