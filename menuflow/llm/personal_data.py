"""Personal data: patterns for protected values, and terms that give those values away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by pattern. A
name beside them can identify a person just as well, so the corpus decides which terms
disclose a protected value: for every word t near a value e, in any letter case, the pointwise
mutual information of t and e is compared with the information content of e itself,

    disclosure(t, e) = log(p(t, e) / (p(t) p(e))) / log(1 / p(e)),

which is 1 when t never occurs without e. Terms at or above the threshold for some value
are generalised wherever they occur, beside that value or not.

Probabilities count different texts over the whole corpus, so copies add nothing. The share
of t's texts that have e nearby is smoothed towards p(e), so a term seen once or twice counts
for less than one that always stands by its value. That share also has a fixed minimum: in a large
corpus, a word that stood by a value once would otherwise count as telling although it is
used elsewhere as well.

Everything is DataFrame operations. Only words that may disclose something are followed
through the corpus, as hashes; texts are never shuffled to gather statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menuflow.session import checkpoint_root

# Possessive loops and look-behinds keep the patterns linear on very long runs of one character class.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
TERM = "term"
# A term is a whole word with a letter in it: a name in any letter case, or a user name.
WORD_CHARACTER = r"[\p{L}\p{M}\p{N}_]"
TERM_PATTERN = rf"(?<!{WORD_CHARACTER})[\p{{M}}\p{{N}}_]*+\p{{L}}{WORD_CHARACTER}*+"
# In a piece cut out of a text, words that the cut may have shortened touch its ends.
INNER_TERM_PATTERN = rf"(?s)(?<=.){TERM_PATTERN}(?=.)"

# Characters on either side of a protected value that count as near it.
NEARBY = 60
# Texts without the value that smoothing adds to those of each term.
ADDED_TEXTS = 1.0
# Share of a value's information that a term may disclose.
DISCLOSURE = 0.8
# Smoothed share of a term's texts that must have the value nearby.
LEAST_SHARE = 0.3
# Rows of hashes, or of texts' few terms, that are sent to every task; more are joined by a shuffle.
BROADCAST_ROWS = 500_000

SPANS = "array<struct<kind: string, start: int, end: int, value: string>>"


def _located(kind: str, matches: str, gaps: str) -> Column:
    """Spans from a text's matches and the pieces between them; offsets count code points from 0."""
    return F.expr(f"""
        aggregate(
            zip_with({matches}, slice({gaps}, 1, size({matches})), (m, gap) -> struct(m, length(gap) AS gap)),
            named_struct('at', 0, 'spans', cast(array() AS {SPANS})),
            (found, x) -> named_struct(
                'at', found.at + x.gap + length(x.m),
                'spans', concat(found.spans, array(named_struct(
                    'kind', '{kind}', 'start', found.at + x.gap, 'end', found.at + x.gap + length(x.m), 'value', x.m)))),
            found -> found.spans)""")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substr(digits, -place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _checked(kind: str, spans: Column) -> Column:
    return F.filter(spans, lambda span: _valid(kind, span["value"]))


def with_protected_values(documents: DataFrame) -> DataFrame:
    """Adds ``protected``: the spans of the four kinds, by kind in their order above, then by start.

    ``documents`` has a column ``text``; null and empty texts have no spans. Matches are
    leftmost and do not overlap within a kind; a match that fails its check is dropped.
    """
    found = documents
    for kind, pattern in PATTERNS.items():
        found = found.withColumn(f"_{kind}", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    for kind, pattern in PATTERNS.items():
        pieces = F.when(F.size(f"_{kind}") > 0, F.split("text", pattern))
        found = found.withColumn(f"_{kind}_gaps", pieces)
    kinds = [_checked(kind, _located(kind, f"_{kind}", f"_{kind}_gaps")) for kind in PATTERNS]
    none = F.array().cast(SPANS)
    return found.select(*documents.columns, F.concat(*(F.coalesce(spans, none) for spans in kinds)).alias("protected"))


def _if_small(rows: DataFrame) -> DataFrame:
    """``rows``, marked to be broadcast if they are few. They should be stored, since they are counted."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def disclosing_terms(documents: DataFrame, disclosure: float = DISCLOSURE, nearby: int = NEARBY) -> DataFrame:
    """(text_hash, terms): for each different text that has some, the terms that disclose a protected value.

    ``documents`` has columns text, text_hash and protected. Terms are compared without regard
    to letter case and returned as the text writes them.
    """
    checkpoint_root(documents.sparkSession)
    term = F.xxhash64(F.lower("word")).alias("term")
    mentions = documents.where(F.size("protected") > 0).select("text_hash", "text", F.explode("protected").alias("p"))
    # One character more than is near, so that a word beginning right there is seen to be whole.
    before = F.expr(f"substring(concat(' ', text), greatest(p.start + 1 - {nearby}, 1), least({nearby} + 1, p.start + 1))")
    after = F.expr(f"substring(concat(text, ' '), p.end + 1, {nearby} + 1)")
    around = mentions.select(
        "text_hash",
        F.xxhash64("p.kind", "p.value").alias("value"),
        F.regexp_extract_all(F.concat(before, F.lit(" | "), after), F.lit(INNER_TERM_PATTERN), F.lit(0)).alias("words"),
    )
    around = around.select("text_hash", "value", F.explode_outer(F.array_distinct("words")).alias("word"))
    around = around.select("text_hash", "value", F.when(F.col("word").isNotNull(), term).alias("term")).distinct().checkpoint()
    texts = documents.select("text_hash").distinct().count()
    values = around.groupBy("value").agg(F.countDistinct("text_hash").alias("value_texts"))
    pairs = around.where("term IS NOT NULL").groupBy("value", "term").agg(F.count("*").alias("pair_texts"))

    def discloses(term_texts: str) -> Column:
        rarity = texts / F.col("value_texts")
        share = (F.col("pair_texts") + ADDED_TEXTS / rarity) / (F.col(term_texts) + ADDED_TEXTS)
        return (rarity > 1) & (share >= LEAST_SHARE) & (F.log(share * rarity) >= disclosure * F.log(rarity))

    # A term is in no fewer texts than it is near values in, which rules most words out before all texts are read.
    near = around.where("term IS NOT NULL").groupBy("term").agg(F.countDistinct("text_hash").alias("near_texts"))
    pairs = pairs.join(values, "value").join(near, "term").where(discloses("near_texts")).checkpoint()
    candidates = _if_small(pairs.select("term").distinct().checkpoint())
    words = F.regexp_extract_all("text", F.lit(TERM_PATTERN), F.lit(0))
    hashes = F.array_distinct(F.transform(words, lambda word: F.xxhash64(F.lower(word))))
    uses = documents.select("text_hash", F.explode(hashes).alias("term")).join(candidates, "term", "left_semi").distinct()
    frequencies = uses.groupBy("term").agg(F.count("*").alias("term_texts"))
    told = pairs.join(frequencies, "term").where(discloses("term_texts")).select("term").distinct().checkpoint()
    # The words of the few telling terms are looked up in the texts again, so no other word is ever stored.
    written = documents.select("text_hash", F.explode(F.array_distinct(words)).alias("word")).select("text_hash", "word", term)
    told_words = written.join(_if_small(told), "term", "left_semi")
    return told_words.groupBy("text_hash").agg(F.sort_array(F.collect_set("word")).alias("terms"))


def private_spans(documents: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """(row, spans) for every row of ``documents``: the protected values, then the terms that disclose such values.

    ``row`` holds all columns as a struct, so only ``text`` has a meaning and other names are free.
    Null and empty texts have no spans; repeated rows are kept. Statistics are joined by the
    text's hash, so ids do not matter.
    """
    rows = documents.select(F.struct("*").alias("row"), F.col("text"), F.xxhash64("text").alias("text_hash"))
    rows = with_protected_values(rows)
    terms = _if_small(disclosing_terms(rows.select("text", "text_hash", "protected"), disclosure).checkpoint())
    joined = rows.drop("text").join(terms, "text_hash", "left")
    # Terms are word characters only, so they can stand in a pattern as they are.
    pattern = F.concat(F.lit(f"(?<!{WORD_CHARACTER})(?:"), F.array_join("terms", "|"), F.lit(f")(?!{WORD_CHARACTER})"))
    joined = joined.withColumn("found", F.when(F.size("terms") > 0, F.regexp_extract_all("row.text", pattern, F.lit(0))))
    joined = joined.withColumn("gaps", F.when(F.size("terms") > 0, F.split("row.text", pattern)))
    return joined.select("row", F.concat("protected", F.coalesce(_located(TERM, "found", "gaps"), F.array().cast(SPANS))).alias("spans"))


def sanitised(text: str = "row.text", spans: str = "spans") -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    return F.expr(f"""
        aggregate(
            array_sort({spans}, (a, b) -> CASE WHEN a.start != b.start THEN a.start - b.start ELSE b.end - a.end END),
            named_struct('at', 0, 'out', ''),
            (done, s) -> named_struct(
                'at', greatest(done.at, s.end),
                'out', CASE WHEN s.start < done.at THEN done.out
                       ELSE concat(done.out, substring({text}, done.at + 1, s.start - done.at), '<', upper(s.kind), '>') END),
            done -> concat(done.out, substring({text}, done.at + 1, length({text}))))""")
