"""Ingredient lists to a dictionary and a bridge table.

Product types carry their ingredients as comma-separated text typed by hand.
Tokens are split on commas and stripped of Unicode white space at both ends;
empty pieces are dropped. Two tokens are the same ingredient when their
lower-case forms are equal, so only case and outer white space fold
('Olive' and 'Olives' stay apart). The dictionary keeps the first spelling seen,
in the order the types were loaded, and gives every ingredient a stable id.

The menu is small and does not grow with sales, so the dictionary and the bridge
are menu-sized; the ingredient mart is reduced map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Unicode white space at either end of a token; (?U) makes \s follow the
# Unicode White_Space property (tab, no-break space, ideographic space, ...).
OUTER_SPACE = r"(?U)^\s+|\s+$"


def strip_unicode_space(col):
    """Remove Unicode white space from both ends of a string."""
    return F.regexp_replace(col, OUTER_SPACE, "")


def fold_case(col):
    """The case-insensitive match key of an ingredient token."""
    return F.lower(col)


def split_ingredients(types: DataFrame) -> DataFrame:
    """(product_type_id, pos, token) for each non-empty piece of each ingredient list.

    ``pos`` is the 1-based position among all comma-separated pieces, empty ones
    included. Extra columns of ``types`` named in it (delivery order, row number)
    are carried along when present.
    """
    carry = [c for c in ("order_key",) if c in types.columns]
    pieces = types.where(F.col("ingredients").isNotNull()).select(
        "product_type_id", *carry, F.posexplode(F.split("ingredients", ",", -1)).alias("p", "piece")
    )
    return pieces.select(
        "product_type_id",
        *carry,
        (F.col("p") + 1).cast("int").alias("pos"),
        strip_unicode_space(F.col("piece")).alias("token"),
    ).where(F.col("token") != "")


def ordered_types(types: DataFrame, order: DataFrame) -> DataFrame:
    """Loaded types with ``order_key``: (delivery sequence, row_no), the order tokens are first seen in.

    ``order`` is (delivery_id, seq) from the delivery log; types keep the row
    number of the staged row that loaded them.
    """
    return types.join(order, "delivery_id").withColumn("order_key", F.struct("seq", "row_no"))


def ingredient_dictionary(tokens: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """(ingredient_id, name): one row per folded ingredient, first spelling kept.

    ``tokens`` needs ``order_key`` (the loading order of the type) and ``pos``.
    With an ``existing`` dictionary, known ingredients keep their ids and new
    ones are numbered after the largest id in first-seen order, so an ingredient
    first seen later always gets a larger id.
    """
    firsts = tokens.groupBy(fold_case(F.col("token")).alias("folded")).agg(
        F.min(F.struct("order_key", "pos", "token")).alias("first")
    )
    firsts = firsts.select(
        "folded", F.col("first.token").alias("name"), F.struct("first.order_key", "first.pos").alias("seen")
    )
    # The dictionary is menu-sized, so ordered windows over all of it are cheap.
    if existing is None:
        return firsts.select(F.row_number().over(Window.orderBy("seen")).cast("long").alias("ingredient_id"), "name")
    known = existing.select("ingredient_id", "name", fold_case(F.col("name")).alias("folded"))
    new = firsts.join(known.select("folded"), "folded", "left_anti")
    new = new.select(
        F.lit(None).cast("long").alias("ingredient_id"),
        "name",
        F.row_number().over(Window.orderBy("seen")).cast("long").alias("rn"),
    )
    both = known.select("ingredient_id", "name", F.lit(None).cast("long").alias("rn")).unionByName(new)
    top = F.coalesce(F.max("ingredient_id").over(Window.partitionBy()), F.lit(0).cast("long"))
    return both.select(F.coalesce(F.col("ingredient_id"), top + F.col("rn")).alias("ingredient_id"), "name")


def ingredient_bridge(tokens: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(product_type_id, ingredient_id, ingredient): distinct pairs of a type and its ingredients."""
    keyed = dictionary.select("ingredient_id", F.col("name").alias("ingredient"), fold_case(F.col("name")).alias("folded"))
    pairs = tokens.select("product_type_id", fold_case(F.col("token")).alias("folded")).distinct()
    return pairs.join(keyed, "folded").select("product_type_id", "ingredient_id", "ingredient")


def spelling_variants(tokens: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Ingredients written in two or more exact spellings, with each spelling's count."""
    per_spelling = tokens.groupBy(fold_case(F.col("token")).alias("folded"), F.col("token").alias("spelling")).agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    variants = F.count(F.lit(1)).over(Window.partitionBy("folded"))
    keyed = dictionary.select(F.col("name").alias("ingredient"), fold_case(F.col("name")).alias("folded"))
    return (
        per_spelling.withColumn("variants", variants)
        .where(F.col("variants") >= 2)
        .join(keyed, "folded")
        .select("ingredient", "spelling", "occurrences")
    )


def usage_by_day(ingredient_usage: DataFrame) -> DataFrame:
    """(order_date, ingredient, uses): sold lines using each ingredient per day, from the ingredient mart."""
    return ingredient_usage.groupBy("order_date", "ingredient").agg(F.count(F.lit(1)).alias("uses"))


def top_ingredients(ingredient_usage: DataFrame, k: int = 10) -> DataFrame:
    """The k most used ingredients of the mart's rows, with each one's share of the k shown."""
    per = ingredient_usage.groupBy("ingredient").agg(F.count(F.lit(1)).alias("uses"))
    order = [F.col("uses").desc(), F.col("ingredient").asc()]
    top = per.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    total = F.sum("uses").over(Window.partitionBy())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "ingredient",
        "uses",
        (F.col("uses").cast("double") / total.cast("double")).alias("share"),
    )
