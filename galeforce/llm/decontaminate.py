"""Benchmark passages inside documents, found by a prefix-filtered join.

An item's text is cut into windows of WINDOW consecutive words. A document can only hold a window if it
holds the window's rarest word, so that one word is the whole necessary prefix: documents' words are
joined with it alone. The word's place in the window then fixes where the window would have to begin; it
must fit into the document, and the document's words there are compared with the window's.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galeforce.session import shared_work_dir

WINDOW = 13
# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Rows of the benchmark side that are broadcast at a time (a few hundred bytes each); a larger
# benchmark is matched in several such blocks.
BLOCK_ROWS = 100_000


def words(text: Column) -> Column:
    """The words of a text in their own letter case; none for null."""
    return F.coalesce(F.array_remove(F.split(text, GAPS, -1), ""), F.array().cast("array<string>"))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def token(word: Column) -> Column:
    """Join key of a word. Full lower case never parts words that are equal in ASCII lower case."""
    return F.xxhash64(F.lower(word))


def in_blocks(table: DataFrame, key: str, match: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``match`` applied to a stored table whole, or to blocks of it small enough to broadcast."""
    blocks = -(-table.count() // BLOCK_ROWS) or 1
    parts = [table.where(F.pmod(F.xxhash64(key), F.lit(blocks)) == b) for b in range(blocks)] if blocks > 1 else [table]
    return reduce(DataFrame.unionByName, (match(F.broadcast(part)) for part in parts))


def item_windows(items: DataFrame) -> DataFrame:
    """item_id, window (its words, spaced), length in words. Items without id or words have none."""
    lowered = items.where("item_id is not null").select("item_id", words(lower_ascii(F.col("text"))).alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - WINDOW, F.lit(0)))
    cut = lowered.where(F.size("words") > 0).select("item_id", "words", F.explode(starts).alias("start"))
    window = F.slice("words", F.col("start") + 1, F.lit(WINDOW))
    return cut.select("item_id", F.array_join(window, " ").alias("window"), F.size(window).alias("length")).distinct()


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_hit and item_ids.

    n_hit counts the document's words inside any occurrence of an item's window; item_ids (sorted as
    strings) are the items with such windows. Letter case counts only beyond ASCII. Null texts have no
    words. Rows that repeat id and text each get the same result; other columns are ignored.
    """
    shared_work_dir(docs.sparkSession)
    owners = item_windows(items).checkpoint()
    windows = owners.select("window", "length").distinct()
    parts = windows.select("window", "length", F.posexplode(F.split("window", " ")).alias("offset", "word"))
    parts = parts.select("window", "length", "offset", token(F.col("word")).alias("token")).checkpoint()

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    split = keyed.select("doc_id", "text_key", words(F.col("text")).alias("words"))

    # How often each benchmark word occurs in all documents; absent ones are the rarest of all.
    spoken = split.select(F.explode("words").alias("word")).select(token(F.col("word")).alias("token"))
    known = parts.select("token").distinct().checkpoint()
    counts = in_blocks(known, "token", lambda block: spoken.join(block, "token").groupBy("token").count())
    rarity = F.struct(F.coalesce("count", F.lit(0)), "token", "offset")
    prefixes = (
        parts.join(counts, "token", "left")
        .groupBy("window", "length")
        .agg(F.min_by(F.struct("token", "offset"), rarity).alias("first"))
        .select("window", "length", "first.token", "first.offset")
        .checkpoint()
    )

    placed = split.select("doc_id", "text_key", "words", F.posexplode("words").alias("at", "word"))
    placed = placed.withColumn("token", token(F.col("word"))).drop("word")

    def occurrences(block: DataFrame) -> DataFrame:
        start = F.col("at") - F.col("offset")
        fits = (start >= 0) & (start + F.col("length") <= F.size("words"))
        there = lower_ascii(F.array_join(F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("length")), " "))
        found = placed.join(block, "token").where(fits).where(there == F.col("window"))
        return found.select("doc_id", "text_key", start.alias("start"), "length", "window")

    hits = in_blocks(prefixes, "window", occurrences).distinct().checkpoint()

    document = ["doc_id", "text_key"]
    spans = hits.groupBy(*document, "start").agg(F.max(F.col("start") + F.col("length")).alias("end"))
    earlier = Window.partitionBy(*document).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    covered = spans.withColumn("fresh", F.greatest(fresh, F.lit(0))).groupBy(*document).agg(F.sum("fresh").alias("n_hit"))
    found = hits.select(*document, "window").distinct().join(owners, "window")
    named = found.groupBy(*document).agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    results = covered.alias("c").join(named.alias("n"), same_document("c", "n")).select("c.*", "item_ids")

    sizes = split.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"))
    return sizes.alias("d").join(results.alias("r"), same_document("d", "r"), "left").select(
        "d.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def same_document(left: str, right: str) -> Column:
    return F.col(f"{left}.doc_id").eqNullSafe(F.col(f"{right}.doc_id")) & (
        F.col(f"{left}.text_key") == F.col(f"{right}.text_key")
    )


def contaminated() -> Column:
    """A document is contaminated when at least a twentieth of its words are a benchmark's."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
