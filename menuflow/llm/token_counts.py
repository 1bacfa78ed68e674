"""Token counts of whole texts by a two-tier table of pre-token lengths.

A tokenizer that drops white space never merges across it, so the token count
of a text is the sum over its white-space separated pre-tokens. Their lengths
come from two tiers, both on the map side, so no pre-token is ever shuffled:

1. a compact hash table of frequent pre-tokens, broadcast once. These are the
   words that the vocabulary holds whole, the ones its own training found
   frequent; the table is bounded by the vocabulary, whatever the data's size.
2. a cache in each Python worker for everything else. Pre-tokens met for the
   first time are encoded by the tokenizer library, together for some hundred texts of an Arrow batch.

Both tiers hold what the library returned, so counts are exact for every text.
"""

from __future__ import annotations

import os
from itertools import repeat

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from menuflow.llm.texts import byte_texts

# Pre-tokens that a worker remembers, and the longest one worth remembering, in bytes.
CACHE_ENTRIES = 400_000
CACHED_BYTES = 64
# Texts counted together; bounds the words and encodings held at once.
TEXTS = 500


def load_tokenizer(tokenizer_json: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer_json)


def encoded_lengths(tokenizer, words: list[bytes]) -> dict[bytes, int]:
    texts = [w.decode("utf-8", "replace") for w in words]
    return dict(zip(words, (len(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False))))


def frequent_lengths(tokenizer) -> dict[bytes, int]:
    """Token counts of the words that the vocabulary holds whole, as written and capitalised."""
    pieces = {p.strip() for p in tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())])}
    words = {w.encode() for p in pieces if len(p.split()) == 1 for w in (p, p.capitalize())}
    return encoded_lengths(tokenizer, sorted(words))


class TokenLengths:
    """The broadcast table of frequent pre-tokens, with each worker's own cache beside it."""

    def __init__(self, tokenizer_json: str) -> None:
        tokenizer = load_tokenizer(tokenizer_json)
        both, apart = tokenizer.encode_batch_fast(["of it", "of"], add_special_tokens=False)
        if len(both.ids) != 2 * len(apart.ids):
            raise ValueError("the tokenizer keeps white space, so its token counts do not add up over words")
        self.tokenizer_json = tokenizer_json
        self.frequent = frequent_lengths(tokenizer)
        self.cache: dict[bytes, int] = {}
        self.tokenizer = None

    def count(self, texts: pa.Array) -> pa.Array:
        """Tokens of each text; null and empty texts have none."""
        parts = [self._count(texts.slice(start, TEXTS)) for start in range(0, max(len(texts), 1), TEXTS)]
        return pa.concat_arrays(parts)

    def _count(self, texts: pa.Array) -> pa.Array:
        frequent, totals, rare = self.frequent, [], []
        for text in byte_texts(texts):
            words = text.split()
            totals.append(sum(map(frequent.get, words, repeat(0))))
            rare.append([w for w in words if w not in frequent])
        lengths = self._cached(set().union(*rare))
        return pa.array([n + sum(map(lengths.__getitem__, words)) for n, words in zip(totals, rare)], pa.int64())

    def _cached(self, words: set[bytes]) -> dict[bytes, int]:
        """Lengths of all the given pre-tokens, encoding those the worker has not met."""
        if self.tokenizer is None:
            self.tokenizer = load_tokenizer(self.tokenizer_json)
        if len(self.cache) > CACHE_ENTRIES:
            self.cache = {}
        new = encoded_lengths(self.tokenizer, [w for w in words if w not in self.cache])
        long = {w: n for w, n in new.items() if len(w) > CACHED_BYTES}
        self.cache.update((w, n) for w, n in new.items() if w not in long)
        return {**self.cache, **long} if long else self.cache

    def __getstate__(self) -> dict:
        return {**self.__dict__, "cache": {}, "tokenizer": None}


def token_count(spark: SparkSession, text: Column, tokenizer_json: str) -> Column:
    """The number of tokens of each text, without added special tokens.

    ``tokenizer_json`` is the content of the tokenizer's file; it travels with the
    broadcast, so executors need no copy of the file. Nulls and empty texts count 0.
    """
    table = spark.sparkContext.broadcast(TokenLengths(tokenizer_json))
    return F.arrow_udf(lambda texts: table.value.count(texts), "long")(text)
