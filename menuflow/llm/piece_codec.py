"""Encoding and decoding with merge-type SentencePiece vocabularies.

The encoder keeps an agenda of adjacent symbol pairs, ordered by the score of the
piece they form, then from left to right. It repeatedly merges the best pair and
offers the two pairs that the merge creates. The agenda of a short unit is a flat list,
that of a long one a heap. No piece of the supported vocabularies has white space after
another character or holds a line break, so merges never cross those places: texts are
cut there into units, and a worker remembers the units that it met lately.

In every Arrow batch, units met for the first time are encoded by the
sentencepiece library as well. A difference stops the job, so results are the
library's own. Decoding is the library's ``decode`` over the whole id sequence.
"""

from __future__ import annotations

import re
from heapq import heappop, heappush
from itertools import chain
from math import inf
from operator import add

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from menuflow.llm.texts import byte_texts

SPACE = "▁"  # how vocabularies write a space
UNIT = re.compile(rb"\n| *[^ \n]+| +")

# Units that a worker remembers, and the longest one worth remembering, in bytes.
CACHE_ENTRIES = 400_000
CACHED_BYTES = 64
# Characters up to which searching a flat agenda is faster than keeping a heap.
FLAT_CHARACTERS = 32
# Texts encoded together.
TEXTS = 500

ENCODED = "ids array<int>, decoded string"


class PieceCodec:
    """A vocabulary with its merge agenda and the worker's remembered units."""

    def __init__(self, model: bytes) -> None:
        self.model = model
        self.library = None
        self.units: dict[bytes, tuple[int, ...]] = {}
        self.older_units: dict[bytes, tuple[int, ...]] = {}

    def __getstate__(self) -> dict:
        return {"model": self.model, "library": None, "units": {}, "older_units": {}}

    def load(self) -> None:
        """Read the vocabulary; refuses those whose merges could cross the cuts between units."""
        if self.library is not None:
            return
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=self.model)
        pieces = {}
        for i in range(library.get_piece_size()):
            if library.is_unused(i):
                raise ValueError("vocabularies with unused pieces are not supported")
            if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i)):
                pieces[library.id_to_piece(i)] = i
        if any("\n" in p or SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("vocabularies whose pieces span words or lines are not supported")
        self.ids = pieces
        self.costs = {p: -library.get_score(i) for p, i in pieces.items()}
        unknown = library.unk_id()
        by_byte = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_ids = None if unknown in by_byte else by_byte
        self.unknown = unknown
        self.end = library.eos_id()
        self.line_break = library.encode("\n")
        self.library = library

    def merge(self, text: str) -> list[int]:
        """The ids of one unit: merge adjacent symbols, best-scored piece first."""
        merged = self.merge_short(text) if len(text) <= FLAT_CHARACTERS else self.merge_long(text)
        out: list[int] = []
        for piece in merged:
            known = self.ids.get(piece)
            if known is not None:
                out.append(known)
            elif self.byte_ids is None:
                out.append(self.unknown)
            else:
                out += [self.byte_ids[b] for b in piece.encode()]
        return out

    def merge_short(self, text: str) -> list[str]:
        """The pieces of a unit; the agenda holds the cost of each symbol's pair with the next."""
        symbols, cost = list(text), self.costs.get
        agenda = [cost(pair, inf) for pair in map(add, text, text[1:])]
        while agenda and (best := min(agenda)) < inf:
            i = agenda.index(best)
            symbols[i] += symbols.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = cost(symbols[i] + symbols[i + 1], inf)
            if i:
                agenda[i - 1] = cost(symbols[i - 1] + symbols[i], inf)
        return symbols

    def merge_long(self, text: str) -> list[str]:
        """The pieces of a unit of any length, with a heap as agenda."""
        symbols: list[str | None] = list(text)
        last = len(symbols) - 1
        left_of = list(range(-1, last))
        right_of = list(range(1, last + 2))
        costs, agenda = self.costs, []
        for i in range(last):
            cost = costs.get(text[i : i + 2])
            if cost is not None:
                heappush(agenda, (cost, i, i + 1, 2))
        while agenda:
            _, left, right, size = heappop(agenda)
            a, b = symbols[left], symbols[right]
            if a is None or b is None or len(a) + len(b) != size:
                continue  # one of the two has been merged since
            symbols[left], symbols[right] = merged, _ = a + b, None
            after = right_of[left] = right_of[right]
            if after <= last:
                left_of[after] = left
                cost = costs.get(merged + symbols[after])
                if cost is not None:
                    heappush(agenda, (cost, left, after, size + len(symbols[after])))
            before = left_of[left]
            if before >= 0:
                cost = costs.get(symbols[before] + merged)
                if cost is not None:
                    heappush(agenda, (cost, before, left, size + len(symbols[before])))
        return [piece for piece in symbols if piece is not None]

    def encode_units(self, units: list[bytes]) -> dict[bytes, tuple[int, ...]]:
        """Encode new units, checking every one against the library."""
        texts = [u.decode("utf-8", "replace") for u in units]
        # A line break before the unit keeps the library from adding its own leading space.
        expected = self.library.encode(["\n" + t for t in texts], num_threads=1)
        skip, found = len(self.line_break), {}
        for unit, text, ids in zip(units, texts, expected):
            merged = self.merge(text.replace(" ", SPACE))
            if merged != ids[skip:]:
                raise RuntimeError(f"the merge agenda and the library disagree on {text[:80]!r}")
            found[unit] = tuple(merged)  # Python's garbage collector passes over tuples of numbers
        return found

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Ids with the end id, and the text decoded from them, made for some texts at a time to bound memory."""
        self.load()
        parts = [self._round_trip(texts.slice(start, TEXTS)) for start in range(0, max(len(texts), 1), TEXTS)]
        return pa.concat_arrays(parts)

    def _round_trip(self, texts: pa.Array) -> pa.Array:
        # The library puts one space before a text that is not empty, and cannot tell a written SPACE from a space.
        cut = [UNIT.findall(b" " + text.replace(SPACE.encode(), b" ")) if text else [] for text in byte_texts(texts)]
        if len(self.units) > CACHE_ENTRIES // 2:  # units that were not met since the last time are forgotten
            self.older_units, self.units = self.units, {}
        missing = set().union(*cut) - self.units.keys()
        self.units.update((u, self.older_units[u]) for u in missing & self.older_units.keys())
        new = self.encode_units([u for u in missing if u not in self.units])
        self.units.update(new)
        encoded = [[*chain.from_iterable(map(self.units.__getitem__, text)), self.end] for text in cut]
        for unit in new:
            if len(unit) > CACHED_BYTES:
                del self.units[unit]
        decoded = [self.library.decode(ids) for ids in encoded]
        return pa.StructArray.from_arrays(
            [pa.array(encoded, pa.list_(pa.int32())), pa.array(decoded, pa.string())], names=["ids", "decoded"]
        )


def encode_and_decode(spark: SparkSession, text: Column, model: bytes) -> Column:
    """struct(ids, decoded) of each whole text: its ids with an end id only, and their decoding.

    ``model`` is the content of the vocabulary file. A null or empty text gives the end
    id alone and an empty text.
    """
    codec = PieceCodec(model)
    codec.load()
    shared = spark.sparkContext.broadcast(codec)
    return F.arrow_udf(lambda texts: shared.value.round_trip(texts), ENCODED)(text)
