"""Ingredient normalisation written as SQL over the loaded-warehouse CTEs (DuckDB dialect).

Unicode white space is spelled out as a character class: tab to carriage
return, next line (U+0085) and every separator (spaces, line and paragraph
separators).
"""

from __future__ import annotations

from menuflow.operators.load_sql import with_warehouse

UNICODE_SPACE = r"[\t\n\x0B\f\r\x{85}\pZ]"

TOKEN_CTES = f"""
split_lists AS (
    SELECT t.product_type_id, dl.seq, t.row_no, string_split(t.ingredients, ',') AS parts
    FROM t_win t JOIN dl USING (delivery_id)
    WHERE t.ingredients IS NOT NULL AND t.ingredients <> ''
),
pieces AS (
    SELECT product_type_id, seq, row_no, unnest(range(1, len(parts) + 1)) AS pos, unnest(parts) AS piece
    FROM split_lists
),
tokens AS (
    SELECT product_type_id, seq, row_no, CAST(pos AS INTEGER) AS pos,
           regexp_replace(piece, '^{UNICODE_SPACE}+|{UNICODE_SPACE}+$', '', 'g') AS token
    FROM pieces
),
kept_tokens AS (SELECT *, lower(token) AS folded FROM tokens WHERE token <> ''),
dictionary AS (
    SELECT CAST(row_number() OVER (ORDER BY seq, row_no, pos) AS BIGINT) AS ingredient_id, token AS name, folded
    FROM (SELECT *, row_number() OVER (PARTITION BY folded ORDER BY seq, row_no, pos) AS rn FROM kept_tokens)
    WHERE rn = 1
),
bridge AS (
    SELECT DISTINCT k.product_type_id, d.name AS ingredient
    FROM kept_tokens k JOIN dictionary d USING (folded)
),
usage AS (
    SELECT o.order_date, b.ingredient
    FROM d_win d JOIN o_win o USING (order_id) JOIN p_win p USING (product_id)
         JOIN bridge b ON b.product_type_id = p.product_type_id
)
"""

SPLIT_INGREDIENTS_SQL = with_warehouse("SELECT product_type_id, pos, token FROM kept_tokens", TOKEN_CTES)
INGREDIENT_DICTIONARY_SQL = with_warehouse("SELECT ingredient_id, name FROM dictionary", TOKEN_CTES)
INGREDIENT_BRIDGE_SQL = with_warehouse("SELECT product_type_id, ingredient FROM bridge", TOKEN_CTES)
INGREDIENT_USAGE_SQL = with_warehouse("SELECT order_date, ingredient FROM usage", TOKEN_CTES)
INGREDIENT_USAGE_BY_DAY_SQL = with_warehouse(
    "SELECT order_date, ingredient, count(*) AS uses FROM usage GROUP BY 1, 2", TOKEN_CTES
)
TOP_INGREDIENTS_SQL = with_warehouse(
    """
    SELECT rank, ingredient, uses, CAST(uses AS DOUBLE) / sum(uses) OVER () AS share FROM (
        SELECT CAST(row_number() OVER (ORDER BY uses DESC, ingredient) AS INTEGER) AS rank, ingredient, uses
        FROM (SELECT ingredient, count(*) AS uses FROM usage GROUP BY 1)
        ORDER BY rank LIMIT 10
    )
    """,
    TOKEN_CTES,
)
SPELLING_VARIANTS_SQL = with_warehouse(
    """
    SELECT d.name AS ingredient, s.spelling, s.occurrences FROM (
        SELECT folded, token AS spelling, count(*) AS occurrences,
               count(*) OVER (PARTITION BY folded) AS variants
        FROM kept_tokens GROUP BY folded, token
    ) s JOIN dictionary d USING (folded) WHERE s.variants >= 2
    """,
    TOKEN_CTES,
)
