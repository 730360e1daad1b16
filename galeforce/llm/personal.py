"""Personal data in texts, and the words that give it away.

E-mail addresses, IP addresses, payment card and telephone numbers are found by pattern. Removing them isn't
enough where other words point at them: a name that stands next to one address wherever it appears reveals
that address. How much a word reveals is estimated from the whole corpus. An item of personal data with
probability P carries -log2 P bits; beside a word that is found near it in a share S of the word's places,
only -log2 S bits of it are left to guess. Words that leave few enough bits are removed, others that still say
too much are generalised. Everything is a column expression: rows never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galeforce.llm.decontaminate import words
from galeforce.llm.spans import bound, matches
from galeforce.session import shared_work_dir

# Kinds in the order in which findings are listed; the last two are words that reveal personal data.
KINDS = ("email", "ip", "card", "phone", "removed", "generalised")
LABELS = ("[email]", "[address]", "[card]", "[phone]", "", "[private]")

# A match begins where a run of its characters begins, or where the match before it has ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
IP_PART = r"0*+(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

WINDOW = 50  # words on either side of an item that count as near it
REACH = 1000  # characters looked at for them
OUTERMOST = 3  # of them, on each side, tell places apart
LEAST_PLACES = 3  # different places in which a word must stand near an item
BITS_LEFT = 2.0  # a word that leaves no more to guess is generalised
BITS_REMOVED = 0.5  # and one that leaves no more than this is removed
LEAST_SHARE = 0.5  # of an item's bits that a word must give away, so that common items don't make all words suspect
BROADCAST_WORDS = 1_000_000  # of 16 bytes each
# Whole addresses are taken first, so that their parts don't count as words.
WORD = EMAIL + r"|[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def digits(hit: Column) -> Column:
    return F.translate(hit, "+-.() ", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check: every second digit from the right counts double."""
    values = F.transform(F.split(F.reverse(number), ""), lambda d: d.cast("int"))
    weighed = F.transform(values, lambda d, at: F.when(at % 2 == 1, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d))
    return F.aggregate(weighed, F.lit(0), lambda a, b: a + b) % 10 == 0


def known_items(text: Column) -> Column:
    """array<struct<kind, start, end, hit>> of the personal data that has a known form, by kind, then place."""

    def found(kind: int, pattern: str, keep=None) -> Column:
        spans = matches(text, pattern)
        spans = spans if keep is None else F.filter(spans, lambda s: keep(s["hit"]))
        return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"], s["end"], s["hit"]))

    def is_card(hit: Column) -> Column:
        return bound(digits(hit), lambda d: F.when(F.length(d).between(13, 19), passes_luhn(d)).otherwise(False))

    return F.concat(
        found(0, EMAIL),
        found(1, IP, lambda hit: hit.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}\z")),
        found(2, CARD, is_card),
        found(3, PHONE, lambda hit: F.length(digits(hit)).between(9, 15)),
    )


def row_key(id_col: str, text_col: str) -> list[Column]:
    """What tells rows apart; rows that agree in it have the same findings."""
    return [F.xxhash64(id_col, text_col).alias("key"), F.xxhash64(F.lit(1), text_col, id_col).alias("key2")]


def surroundings(docs: DataFrame) -> DataFrame:
    """item, place (hashed) and words for every item of personal data in ``docs`` (text, items).

    ``words`` are those near the item. Copies of a text, also if edited, are one place: they share the outermost words on
    one side at least, and all places of an item that share a side with another one count as place 0.
    """
    one = docs.select("text", F.explode("items").alias("i"))
    start = F.greatest(F.col("i.start") - REACH, F.lit(0))
    left = F.regexp_replace(F.substring("text", start + 1, F.col("i.start") - start), F.when(start > 0, r"^\S*").otherwise("^"), F.lit(""))
    right = F.regexp_replace(F.substring("text", F.col("i.end") + 1, F.lit(REACH)), r"(?<!\S)\S*+\z", "")
    near = one.select(
        F.xxhash64("i.kind", F.when(F.col("i.kind") == 0, F.lower("i.hit")).otherwise(digits(F.col("i.hit")))).alias("item"),
        words(F.lower(left)).alias("left"),
        F.slice(words(F.lower(right)), 1, WINDOW).alias("right"),
    )
    near = near.withColumn("left", F.reverse(F.slice(F.reverse("left"), 1, WINDOW)))
    last = F.reverse(F.slice(F.reverse("right"), 1, OUTERMOST))
    near = near.select(
        "item", F.xxhash64(F.slice("left", 1, OUTERMOST)).alias("l"), F.xxhash64(last).alias("r"), F.concat("left", "right").alias("words")
    ).checkpoint()
    places = near.select("item", "l", "r").distinct()
    shared = [places.groupBy("item", side).agg(F.count("*").alias(f"n_{side}")) for side in ("l", "r")]
    places = places.join(shared[0], ["item", "l"]).join(shared[1], ["item", "r"])
    place = F.when((F.col("n_l") == 1) & (F.col("n_r") == 1), F.xxhash64("l", "r")).otherwise(0)
    return near.join(places.select("item", "l", "r", place.alias("place")), ["item", "l", "r"]).select("item", "place", "words")


def revealing_words(docs: DataFrame) -> DataFrame:
    """word (hashed) and bits, what is left to guess of the item it says most about, for ``docs`` (text, items)."""
    spark = docs.sparkSession
    near = surroundings(docs).checkpoint()
    items = near.groupBy("item", "place").agg(F.sum(F.size("words")).alias("size"))
    items = items.groupBy("item").agg(F.count("*").alias("places"), F.sum("size").alias("size"))
    items = items.where(F.col("places") >= LEAST_PLACES).select("item", "size").checkpoint()
    if items.isEmpty():
        return spark.createDataFrame([], "word long, bits double")
    pairs = near.join(items, "item", "left_semi").select("item", "place", F.explode("words").alias("word"))
    pairs = pairs.where(~F.col("word").rlike(r"^[0-9]+\z"))
    pairs = pairs.groupBy("item", F.xxhash64("word").alias("word"), "place").agg(F.count("*").alias("n"))
    pairs = pairs.groupBy("item", "word").agg(F.count("*").alias("places"), F.sum("n").alias("together"))
    pairs = pairs.where(F.col("places") >= LEAST_PLACES).checkpoint()

    everywhere = docs.select(F.explode(words(F.lower("text"))).alias("word")).select(F.xxhash64("word").alias("word"))
    counts = everywhere.join(small(pairs.select("word").distinct()), "word", "left_semi").groupBy("word").agg(F.count("*").alias("n"))
    total = docs.agg(F.sum(F.size(words(F.col("text"))))).first()[0]
    # What copies add to the word's places near the item counts on neither side.
    elsewhere = F.greatest(F.col("n") - F.col("together"), F.lit(0))
    left = -F.log2(F.col("places") / (elsewhere + F.col("places")))
    whole = F.log2(F.greatest(total / F.col("size"), F.lit(1.0)))
    judged = pairs.join(counts, "word").join(items, "item").select("word", left.alias("left"), whole.alias("whole"))
    judged = judged.where((F.col("left") <= BITS_LEFT) & (F.col("left") <= (1 - LEAST_SHARE) * F.col("whole")) & (F.col("whole") > 0))
    return judged.groupBy("word").agg(F.min("left").alias("bits")).checkpoint()


def small(hashed: DataFrame) -> DataFrame:
    """A table of hashes, stored, and broadcast if it has at most BROADCAST_WORDS rows."""
    stored = hashed.checkpoint()
    return F.broadcast(stored) if stored.count() <= BROADCAST_WORDS else stored


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``text`` and ``findings``, array<struct<kind, start, end>> by kind, then place.

    ``kind`` is an index into KINDS. Words that reveal personal data are found wherever they stand; plain numbers are no
    such words. A null text is empty and has no findings; other columns are ignored.
    """
    shared_work_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    revealing = revealing_words(rows.select("text", known_items(F.col("text")).alias("items")))

    keys = row_key("id", "text")
    spread = rows.select(*keys, F.explode(F.array_distinct(words(F.lower("text")))).alias("term"))
    hits = spread.withColumn("word", F.xxhash64("term")).join(small(revealing), "word")
    terms = hits.select("key", "key2", "term", "bits").distinct().groupBy("key", "key2")
    terms = terms.agg(F.map_from_entries(F.collect_list(F.struct("term", "bits"))).alias("terms"))

    def found(items: Column) -> Column:
        def revealed(s: Column) -> Column:
            kind = F.when(F.element_at("terms", F.lower(s["hit"])) <= BITS_REMOVED, 4).otherwise(5)
            return F.struct(kind.alias("kind"), s["start"], s["end"])

        plain = F.transform(items, lambda i: F.struct(i["kind"], i["start"], i["end"]))
        more = F.array_sort(F.transform(F.filter(matches(F.col("text"), WORD), lambda s: F.map_contains_key("terms", F.lower(s["hit"]))), revealed))
        return F.when(F.col("terms").isNull(), plain).otherwise(F.concat(plain, more))

    joined = rows.select("*", *keys).join(terms, ["key", "key2"], "left")
    return joined.select(F.col("id").alias(id_col), "text", bound(known_items(F.col("text")), found).alias("findings"))


def sanitized(text: Column, findings: Column) -> Column:
    """``text`` with every finding replaced by the label of its kind; of overlapping ones the first counts."""
    labels = F.array(*map(F.lit, LABELS))
    ordered = F.array_sort(F.transform(findings, lambda f: F.struct(f["start"], f["end"], f["kind"])))
    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, f: Column) -> Column:
        before = F.substring(text, state["at"] + 1, f["start"] - state["at"])
        parts = F.concat(state["parts"], F.array(before, F.element_at(labels, f["kind"] + 1)))
        covered = f["start"] < state["at"]
        return F.struct(
            F.greatest(state["at"], f["end"]).alias("at"), F.when(covered, state["parts"]).otherwise(parts).alias("parts")
        )

    def ended(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))

    return F.when(F.size(findings) == 0, text).otherwise(F.aggregate(ordered, first, step, ended))


def listing(findings: Column) -> Column:
    """The findings as kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(findings, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ","
    )


def count_of(findings: Column, kind: int) -> Column:
    return F.size(F.filter(findings, lambda f: f["kind"] == kind)).cast("long")
