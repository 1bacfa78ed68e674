"""Vector codes, source mixtures and ranked search against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from menuflow.llm import lexical_search, source_mixing, vector_codes

# Null, empty, without terms, white space of all kinds, letters beyond ASCII, a very long text, equal texts.
ODD = [None, "", " \n\t", "-- !", "a  b\v\fc ", "İ É 日本語 😀 1.2", "ab" * 3000, "x y Z " * 3000, "one", "one"]


def sentences(count: int, seed: int = 0) -> list[str]:
    draw = random.Random(seed)
    words = [f"{a}{b}{i}" for a in "abcd" for b in "aeio" for i in range(12)]
    return [" ".join(draw.choices(words, [1 / (i + 1) for i in range(len(words))], k=draw.randint(1, 60))) for _ in range(count)]


def plain_codes(vectors: list[list[float]], parts: int, entries: int, rounds: int):
    whole = np.array([[math.floor(1024 * x) for x in v] for v in vectors], np.int64)
    columns, codebooks = [], []
    for part in np.split(whole, parts, axis=1):
        book = part[:entries].copy()
        for turn in range(rounds + 1):
            distances = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            nearest = distances.argmin(axis=1)
            if turn < rounds:
                for e in set(nearest.tolist()):
                    members = part[nearest == e]
                    book[e] = members.sum(axis=0) // len(members)
        columns.append((nearest, distances.min(axis=1)))
        codebooks.append(book)
    return np.stack([c for c, _ in columns], axis=1).tolist(), sum(d for _, d in columns).tolist(), codebooks


@pytest.mark.parametrize("rows", [3, 700])
def test_codes_equal_those_of_plain_k_means(spark, rows):
    draw = np.random.default_rng(rows)
    centres = draw.normal(size=(9, 8))
    vectors = [(centres[i % 9] + 0.2 * draw.normal(size=8)).round(2).tolist() for i in range(rows)]
    vectors[2] = vectors[1]
    odd = [None, [], [1.0] * 3, [math.nan] * 8, [math.inf] * 8, [None] * 8, [1e30] * 8]
    table = [(i, v, "c") for i, v in enumerate(vectors)] + [(1000 + i, v, None) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(table, "key long, v array<double>, code string").repartition(5)
    coded, codebooks = vector_codes.compress(frame, "v", "key", parts=4, entries=32, rounds=3)
    found = sorted((r.row.key, r.row.code, r.code, r.error) for r in coded.collect())
    codes, errors, expected = plain_codes(vectors, 4, 32, 3)
    assert found == [(i, "c", c, e) for i, (c, e) in enumerate(zip(codes, errors))]
    assert all((a == b).all() for a, b in zip(codebooks, expected))


def test_no_vectors_give_no_codes(spark):
    frame = spark.createDataFrame([(1, None)], "key long, v array<float>")
    coded, codebooks = vector_codes.compress(frame, "v", "key")
    assert coded.count() == 0 and codebooks == []


def test_words_are_counted_as_python_splits_them():
    texts = ODD + sentences(1100)
    expected = [len((t or "").encode().split()) for t in texts]
    assert source_mixing.word_counts(pa.array(texts)).to_pylist() == expected
    assert source_mixing.word_counts(pa.array(texts).slice(5, 600)).to_pylist() == expected[5:605]
    assert source_mixing.word_counts(pa.array([], pa.string())).to_pylist() == []


def test_places_go_to_the_highest_quotients():
    draw = random.Random(4)
    for _ in range(200):
        wants = [Fraction(draw.randint(0, 50), draw.randint(1, 9)) for _ in range(draw.randint(1, 7))]
        places = draw.randint(0, 40)
        quotients = sorted(((-w / (2 * k + 1), i) for i, w in enumerate(wants) if w for k in range(places)))
        expected = Counter(i for _, i in quotients[:places])
        assert source_mixing.apportion(wants, places, [places] * len(wants)) == [expected[i] for i in range(len(wants))]


def test_mixtures_meet_their_targets(spark):
    draw = random.Random(1)
    rows = [(i, draw.choice(["a", "a", "a", "b", "é", None]), draw.randint(0, 900)) for i in range(600)] + [(None, "b", 50)] * 40 + [(7, "empty", 0)]
    frame = spark.createDataFrame(rows, "id long, source string, size long")
    mixed = source_mixing.mix(frame, shards=5).collect()
    assert Counter((r.id, r.source, r.size) for r in mixed) == Counter(rows)
    assert sorted(map(str, mixed)) == sorted(map(str, source_mixing.mix(frame.repartition(3), shards=5).collect()))
    taken, shards, sizes = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in mixed:
        assert all(0 <= p.first < p.last <= r.size for p in r.pieces)
        assert max(Counter(w for p in r.pieces for w in range(p.first, p.last)).values(), default=0) <= 2
        sizes[r.source] += r.size
        for p in r.pieces:
            taken[r.source] += p.last - p.first
            shards[p.shard] += p.last - p.first
    targets = {r.source: r.target for r in mixed}
    assert all(abs(taken[s] - t) <= source_mixing.BLOCK_WORDS for s, t in targets.items())
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values())) and all(targets[s] <= 2 * n for s, n in sizes.items())
    assert set(shards) == set(range(5)) and max(shards.values()) - min(shards.values()) <= 2 * source_mixing.BLOCK_WORDS
    assert source_mixing.mix(frame.limit(0)).count() == 0


def ranked(texts: list[tuple[int | None, str | None]], query: str, k: int) -> list[tuple[int | None, int]]:
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    bags = [(i, Counter(terms(t))) for i, t in texts]
    bags = [(i, b) for i, b in bags if b]
    total, words = len(bags), sum(sum(b.values()) for _, b in bags)
    frequency = Counter(t for _, b in bags for t in b)
    found = []
    for i, bag in bags:
        m = 25 + 75 * sum(bag.values()) * total // words
        score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * frequency[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in terms(query) if t in bag)
        if score > 0:
            found.append((i, score))
    return sorted(found, key=lambda x: (-x[1], x[0] is None, x[0] or 0))[:k]


@pytest.mark.parametrize("segment_terms", [400, 2_000_000])
def test_search_equals_scoring_every_document(spark, tmp_path, segment_terms):
    texts = list(enumerate(sentences(500) + ODD)) + [(None, "one two"), (3, "one"), *((900 + i, "same words here") for i in range(60))]
    queries = [*sentences(8, 9), "one one TWO", "é 日本語", "same words", "unheard-of?", "", None]
    folder = f"file://{tmp_path}/index"
    lexical_search.write_index(spark.createDataFrame(texts, "id long, text string").repartition(4), folder, segment_terms)
    frame = spark.createDataFrame(list(enumerate(queries)), "query long, text string")
    found = defaultdict(list)
    for row in lexical_search.search(spark, folder, frame, k=7).orderBy("query", "rank").collect():
        found[row.query].append((row.rank, row.id, row.score))
    for number, query in enumerate(queries):
        assert found[number] == [(r + 1, *hit) for r, hit in enumerate(ranked(texts, query, 7))]


def test_an_empty_index_finds_nothing(spark, tmp_path):
    documents = spark.createDataFrame([(1, None)], "id long, text string")
    lexical_search.write_index(documents, f"file://{tmp_path}/index")
    queries = spark.createDataFrame([(0, "words")], "query long, text string")
    assert lexical_search.search(spark, f"file://{tmp_path}/index", queries).count() == 0
