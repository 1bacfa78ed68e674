"""Text statistics, and rejection of documents made of lines that their host repeats.

Lines are normalised and hashed. A line that occurs in more than a given number of
different documents of one host is boilerplate: it is removed, and a document that
loses too many of its words this way is rejected. Exact copies count as one document,
so a copied article does not turn its own lines into boilerplate.

Everything is DataFrame operations. Verdicts need the hashes and word counts of lines only, so
no text is stored or shuffled for them; ``without_boilerplate`` builds the cleaned texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menuflow.session import checkpoint_root

BLANKS = "[ \\t-\\r]+"
SYMBOLS = "[#*$%&|<>]"

# A line in more different documents of its host than this is boilerplate.
LINE_DOCUMENTS = 10
# A document is rejected when boilerplate makes up more than this share of its words.
DEPLETED_SHARE = 0.5


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, BLANKS), "")


def line_hash(line: Column) -> Column:
    """The hash of a line without regard to letter case, digits and the width of blanks."""
    return F.xxhash64(F.lower(F.regexp_replace(F.trim(F.regexp_replace(line, BLANKS, " ")), "[0-9]", "0")))


def with_text_statistics(documents: DataFrame) -> DataFrame:
    """(row columns but text) plus n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and lines.

    ``lines`` holds the hash and the number of words of every line that has a word. n_repeat_words counts the words inside three-word windows that
    occur at least twice in the text. Null and empty texts have zero everywhere.
    """
    rest = [c for c in documents.columns if c != "text"]
    text = F.coalesce("text", F.lit(""))
    base = documents.select(*rest, text.alias("text"), words_of(text).alias("words"), F.split(text, "\n").alias("raw_lines"))
    windows = "transform(slice(words, 1, greatest(size(words) - 2, 0)), (w, i) -> xxhash64(w, words[i + 1], words[i + 2]))"
    counted = base.select(
        *rest,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", BLANKS, "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.filter("raw_lines", lambda line: line.rlike("[^ \\t-\\r]")).alias("full_lines"),
        F.expr(windows).alias("windows"),
    )
    # Windows sorted by hash put equal ones side by side; texts without a repeated window skip that.
    repeated = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    sorted_windows = counted.withColumn("ordered", F.when(repeated, ordered))
    twins = "transform(filter(ordered, (w, j) -> w.h <=> get(ordered, j - 1).h or w.h <=> get(ordered, j + 1).h), w -> w.i)"
    starts = sorted_windows.withColumn("starts", F.sort_array(F.expr(twins)))
    covered = "aggregate(transform(starts, (s, j) -> least(3, coalesce(get(starts, j + 1) - s, 3))), 0L, (n, x) -> n + x)"
    return starts.select(
        *rest,
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.expr(covered), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.transform("full_lines", lambda line: F.struct(line_hash(line).alias("line"), F.size(words_of(line)).alias("words"))).alias("lines"),
    )


def frequent_lines(documents: DataFrame, host: str, limit: int = LINE_DOCUMENTS) -> DataFrame:
    """(host, line) for lines in more than ``limit`` different documents of the host.

    ``documents`` has columns host, ``text_hash`` and ``lines``.
    """
    different = documents.select(host, "text_hash", F.array_distinct("lines.line").alias("line")).dropDuplicates([host, "text_hash"])
    per_line = different.select(host, F.explode("line").alias("line")).groupBy(host, "line").count()
    return per_line.where(F.col("count") > limit).select(host, "line")


def _keyed(documents: DataFrame, host: str) -> DataFrame:
    """(row, host, text, text_hash): all columns as a struct, so their names are free; a null host is one host."""
    return documents.select(F.struct("*").alias("row"), F.coalesce(host, F.lit("")).alias("host"), "text", F.xxhash64("text").alias("text_hash"))


def line_verdicts(
    documents: DataFrame, host: str = "source", limit: int = LINE_DOCUMENTS, depleted_share: float = DEPLETED_SHARE
) -> DataFrame:
    """(doc_id, the text statistics, removed_words, depleted) for every row of ``documents``.

    ``removed_words`` counts the words in boilerplate lines; ``depleted`` tells whether they are
    more than ``depleted_share`` of all words. ``documents`` has doc_id, text and the host
    column, other columns do not matter. Documents without a host share one. Repeated rows are
    judged one by one; null and empty texts are never depleted.
    """
    checkpoint_root(documents.sparkSession)
    rows = _keyed(documents.select("doc_id", "text", host), host).select("row.doc_id", "host", "text", "text_hash")
    judged = with_text_statistics(rows).checkpoint().withColumn("number", F.monotonically_increasing_id())
    lines = judged.select("number", "host", F.explode("lines").alias("l")).select("number", "host", "l.line", "l.words")
    removed = lines.join(frequent_lines(judged, "host", limit), ["host", "line"], "left_semi")
    removed = removed.groupBy("number").agg(F.sum("words").cast("long").alias("removed"))
    joined = judged.drop("lines", "host", "text_hash").join(removed, "number", "left")
    joined = joined.withColumn("removed_words", F.coalesce("removed", F.lit(0))).drop("number", "removed")
    return joined.withColumn("depleted", F.col("removed_words") > depleted_share * F.col("n_words"))


def without_boilerplate(documents: DataFrame, host: str = "source", limit: int = LINE_DOCUMENTS) -> DataFrame:
    """The rows of ``documents``, their texts without the boilerplate lines and otherwise in the old order.

    All columns stay; nulls and blank lines stay as they are.
    """
    rows = _keyed(documents, host)
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    hashed = rows.select("host", "text_hash", F.transform(lines, lambda line: F.struct(line_hash(line).alias("line"))).alias("lines"))
    boilerplate = frequent_lines(hashed, "host", limit)
    uses = hashed.select("host", "text_hash", F.explode(F.array_distinct("lines.line")).alias("line"))
    removed = uses.join(boilerplate, ["host", "line"], "left_semi").groupBy("host", "text_hash").agg(F.collect_set("line").alias("removed"))
    joined = rows.join(removed, ["host", "text_hash"], "left")
    left = F.filter(F.split("text", "\n"), lambda line: ~line.rlike("[^ \\t-\\r]") | ~F.array_contains("removed", line_hash(line)))
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return joined.select(F.col("row").withField("text", text).alias("row")).select("row.*")
