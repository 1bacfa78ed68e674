"""Reading texts inside tasks, and numpy-friendly pieces of them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

# Texts converted to Python objects at a time; the rest of a batch stays in Arrow's buffers.
SLICE_ROWS = 256


def byte_texts(texts: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of every text of an Arrow column, in order; a null is empty."""
    column = texts.cast(pa.binary())
    for start in range(0, len(column), SLICE_ROWS):
        for value in column.slice(start, SLICE_ROWS).to_pylist():
            yield value or b""
