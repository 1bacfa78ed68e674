"""Near-duplicate groups when one text makes up most rows."""

from __future__ import annotations

import pytest

from menuflow.llm import simhash


@pytest.mark.parametrize("most_hot", [1, 2, 10_000])
def test_groups_do_not_depend_on_what_counts_as_hot(spark, monkeypatch, most_hot):
    """With 1 no fingerprint is hot, with 2 only the repeated text's, with 10,000 all are."""
    monkeypatch.setattr(simhash, "MOST_HOT", most_hot)
    texts = ["the same short notice for all readers"] * 30 + [f"number {i} tells {i * 7} other things" for i in range(12)] + [None, "", " \n"]
    rows = spark.createDataFrame(list(enumerate(texts, start=5)), "doc_id long, text string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(rows).collect()}

    prints = {i: simhash.fingerprint((t or "").encode(), 3) for i, t in enumerate(texts, start=5)}
    smallest = {i: i for i in prints}
    for _ in prints:  # the slow obvious way: take over the smallest id of any linked text
        smallest = {i: min(smallest[j] for j in prints if ((prints[i] ^ prints[j]) & (1 << 64) - 1).bit_count() <= 3) for i in prints}
    assert got == {i: (prints[i], smallest[i]) for i in prints}
