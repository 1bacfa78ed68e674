"""A brute-force, one-delivery-at-a-time warehouse load in plain Python.

It follows the load rules literally: deliveries in order of (received_at,
delivery_id), feeds in order, a dictionary of loaded keys updated after every
file. Tests compare the set-based Spark load with it on small tables.
"""

from __future__ import annotations

import re

import pyarrow.parquet as pq

FEEDS = ("product_types", "products", "sales_orders", "order_details")
KEYS = {
    "product_types": "product_type_id",
    "products": "product_id",
    "sales_orders": "order_id",
    "order_details": "order_details_id",
}
REQUIRED = {
    "product_types": ("name", "category", "ingredients"),
    "products": ("size", "price"),
    "sales_orders": ("order_date", "order_time"),
    "order_details": ("quantity",),
}
TIME = re.compile(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$")


def read_rows(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def offer_file(loaded: dict[str, dict], feed: str, rows: list[dict]) -> tuple[int, int, str]:
    """Apply one delivery file to ``loaded``; returns (rows, loaded, status)."""
    key = KEYS[feed]
    keys = [r[key] for r in rows]
    rejected = any(k is None for k in keys) or len(set(keys)) != len(keys)
    if feed == "sales_orders":
        rejected = rejected or any(r["order_time"] is not None and not TIME.match(r["order_time"]) for r in rows)
    if rejected:
        return len(rows), 0, "rejected"
    if feed == "products":
        kept = [r for r in rows if r["product_type_id"] in loaded["product_types"]]
    elif feed == "order_details":
        kept = [r for r in rows if r["order_id"] in loaded["sales_orders"] and r["product_id"] in loaded["products"]]
    else:
        kept = rows
    if any(r[c] is None for r in kept for c in REQUIRED[feed]):
        return len(rows), 0, "failed"
    n = 0
    for r in kept:
        if r[key] not in loaded[feed]:
            loaded[feed][r[key]] = r
            n += 1
    return len(rows), n, "loaded"


def sequential_load(root: str, offered_again: tuple[str, ...] = ()):
    """Returns (files, loaded) where files[(delivery_id, feed)] = (rows, loaded, status)
    and loaded[feed][key] = the staged row that loaded it.

    Afterwards all files of the feeds ``offered_again`` are offered once more, feed by feed."""
    deliveries = sorted(read_rows(root, "deliveries"), key=lambda d: (d["received_at"], d["delivery_id"]))
    by_delivery = {feed: {} for feed in FEEDS}
    for feed in FEEDS:
        for row in read_rows(root, feed):
            by_delivery[feed].setdefault(row["delivery_id"], []).append(row)
    loaded = {feed: {} for feed in FEEDS}
    files = {}
    for d in deliveries:
        for feed in FEEDS:
            if rows := by_delivery[feed].get(d["delivery_id"]):
                files[(d["delivery_id"], feed)] = offer_file(loaded, feed, rows)
    for feed in offered_again:
        for d in deliveries:
            offer_file(loaded, feed, by_delivery[feed].get(d["delivery_id"], []))
    return files, loaded
