"""Lines that repeat across documents, the longer ones up to one changed, added or missing word.

Equal lines are one class, known by its hash. Two different long lines within one word of each other agree in
about half of their words, the first or the last ones, so only classes that share such a half with another
go on. Those emit their deletion neighbourhood: for every place, the hash of the line without the word
there, and of the whole line parted there. Equal hashes meet; each class is compared with the earliest
one it meets, and dropped if all other words are equal. Everything is DataFrame operations, and no step
lists the pairs of a group.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galeforce.session import work_path

# One word is too much of a shorter line: "Chapter 1" and "Chapter 2" differ. Those only go if they are equal.
LEAST_WORDS = 8
LEAST_LENGTH = 2 * LEAST_WORDS - 1
LINE = ["doc_id", "text_key", "line_no"]


def half_keys(words: Column) -> list[Column]:
    """Hashes of the first and the last half, for partners of about as many words; null for short lines.

    Lines of 4b to 4b + 3 words share a half length, 2b words. One of 4b words may have a partner of one word
    fewer, so it has the halves of that length too; for other lines those are null.
    """
    keys = []
    for fewer in (0, 1):
        half = 2 * F.floor((F.size(words) - fewer) / 4).cast("int")
        first = F.xxhash64(half, F.lit("first"), F.slice(words, F.lit(1), half))
        last = F.xxhash64(half, F.lit("last"), F.slice(words, F.size(words) - half + 1, half))
        needed = (F.size(words) >= LEAST_WORDS) & (F.length("line") >= LEAST_LENGTH)
        if fewer:
            needed &= (F.size(words) % 4 == 0) & (F.size(words) > LEAST_WORDS)
        keys += [F.when(needed, first), F.when(needed, last)]
    return keys


def lines_of(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, line_no (from 0) and line of all lines that are not blank."""
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.split("text", "\n", -1).alias("lines"))
    lines = keyed.select("doc_id", "text_key", F.posexplode("lines").alias("line_no", "line"))
    return lines.where(F.col("line").rlike(r"\S"))


def neighbourhood(lines: DataFrame) -> DataFrame:
    """first, at, missing (0 or 1 words) and key for every variant of each line.

    ``lines`` has first, line, and same_start and same_end: whether another line shares that half, so
    that they can differ in the other one. Equal keys have the same ``at``.
    """
    # Dealt out while each line is one row, so that its words are in one place for the running sums.
    lines = lines.repartition("first").withColumn("words", F.split("line", " "))
    # An end mark gives the place behind the last word, where a longer line may go on.
    marked = F.concat("words", F.array(F.lit("\n")))
    half = 2 * F.floor((F.size("words") - 1) / 4)
    # Sizes are taken once a line, before it is spread over rows.
    sized = lines.select(
        "first",
        F.size(marked).alias("n"),
        F.when(F.col("same_end"), 0).otherwise(half).alias("low"),
        F.when(F.col("same_start"), F.size("words")).otherwise(F.size("words") - half).alias("high"),
        marked.alias("marked"),
    )
    words = sized.select("first", "n", "low", "high", F.posexplode("marked").alias("at", "word"))
    from_start = F.xxhash64("word", "at", F.lit("start"))
    from_end = F.xxhash64("word", F.col("n") - F.col("at"), F.lit("end"))
    # Running sums by exclusive or, which also takes out what was put in.
    whole_line = Window.partitionBy("first")
    so_far = whole_line.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.bit_xor(from_start).over(so_far).bitwiseXOR(from_start)
    after = F.bit_xor(from_end).over(whole_line).bitwiseXOR(F.bit_xor(from_end).over(so_far))
    sums = words.select("first", "n", "low", "high", "at", before.alias("before"), after.alias("after"), from_end.alias("own"))
    without = F.struct(F.lit(1).alias("missing"), F.xxhash64("before", "after", "at", F.col("n") - 1).alias("key"))
    whole = F.xxhash64("before", F.col("after").bitwiseXOR(F.col("own")), "at", "n")
    parted = F.struct(F.lit(0).alias("missing"), whole.alias("key"))
    variants = sums.where("at between low and high").select("first", "n", "at", F.explode(F.array(without, parted)).alias("v"))
    return variants.where("at < n - 1 or v.missing = 0").select("first", "at", "v.*")


def near_copies(classes: DataFrame, docs: DataFrame) -> DataFrame:
    """h0 and h1 of every class within one word of a class whose first line is earlier."""
    # Where the half of another class is shared, the differing word lies in the other half.
    keys = F.array(*(F.struct(F.lit(i % 2 == 0).alias("start"), F.col(f"k{i}").alias("half")) for i in range(4)))
    halves = classes.select("h0", F.explode(keys).alias("k")).select("h0", "k.*").where("half is not null")
    shared = halves.groupBy("half").agg(F.min("h0").alias("low"), F.max("h0").alias("high"))
    shared = halves.join(shared.where("low < high").select("half"), "half")
    shared = shared.groupBy("h0").agg(F.max("start").alias("same_start"), F.max(~F.col("start")).alias("same_end"))
    active = classes.select("h0", "h1", "first").join(shared, "h0")
    active = active.select("h0", "h1", "first", "first.*", "same_start", "same_end")

    owners = active.select("doc_id").distinct()
    texts = lines_of(docs.join(owners, docs["doc_id"].eqNullSafe(owners["doc_id"]), "left_semi"))
    texts = texts.where(F.length("line") >= LEAST_LENGTH)
    same = [texts[c].eqNullSafe(active[c]) for c in LINE]
    found = texts.join(active, same[0] & same[1] & same[2])
    found = found.select("h0", "h1", "first", "line", "same_start", "same_end").dropDuplicates(["first"])
    path = work_path(docs.sparkSession, "line_dedup", uuid.uuid4().hex)
    found.write.parquet(path)
    found = docs.sparkSession.read.parquet(path)

    variants = neighbourhood(found)
    earliest = variants.groupBy("key").agg(F.min(F.struct("first", "missing")).alias("e"), F.count("*").alias("met"))
    met = variants.join(earliest.where("met > 1"), "key").where("e.first < first")
    met = met.select("first", "at", "missing", F.col("e.first").alias("e_first"), F.col("e.missing").alias("e_missing"))

    def rest(words: str, missing: str) -> Column:
        left = F.slice(words, F.lit(1), F.col("at"))
        return F.concat(left, F.slice(words, F.col("at") + F.col(missing) + 1, F.size(words)))

    words = F.split("line", " ")
    other = found.select(F.col("first").alias("e_first"), words.alias("e_words"))
    both = met.distinct().join(found.select("h0", "h1", "first", words.alias("words")), "first").join(other, "e_first")
    return both.where(rest("words", "missing") == rest("e_words", "e_missing")).select("h0", "h1").distinct()


def drop_repeated_lines(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """doc_id, text without repeated lines, and n_dropped, a row per row of ``docs`` (doc_id, text).

    A line goes if an earlier line (by doc_id, then place) equals it, or differs in one word where both have
    LEAST_WORDS words or more. Blank lines stay, as they part paragraphs. A null text stays null. Rows without doc_id come first; rows that repeat both id and
    text are one document, so they lose the same lines. Of other columns, those named in ``keep`` are carried along.
    """
    spark = docs.sparkSession
    lines = lines_of(docs).withColumn("words", F.split("line", " "))
    hashed = lines.select(
        F.struct(*LINE).alias("place"),
        F.xxhash64("line").alias("h0"),
        F.xxhash64("line", F.lit(1)).alias("h1"),
        *(key.alias(f"k{i}") for i, key in enumerate(half_keys(F.col("words")))),
    )
    path = work_path(spark, "line_dedup", uuid.uuid4().hex)
    hashed.write.parquet(path)
    hashed = spark.read.parquet(path)

    classes = hashed.groupBy("h0", "h1").agg(
        F.min("place").alias("first"), F.count("*").alias("copies"), *(F.min(f"k{i}").alias(f"k{i}") for i in range(4))
    )
    classes.write.parquet(f"{path}-classes")
    classes = spark.read.parquet(f"{path}-classes")

    # Of a class that is near an earlier one all lines go, of others all but the first.
    near = near_copies(classes, docs).select("h0", "h1", F.lit(None).alias("first"), F.lit(True).alias("near"))
    copied = classes.where("copies > 1").select("h0", "h1", "first", F.lit(False).alias("near"))
    # A class may be both. Grouping here would keep Spark from splitting a very common line in the join.
    gone = hashed.select("h0", "h1", "place").join(copied.unionByName(near), ["h0", "h1"]).where("near or first < place")
    by_text = gone.groupBy("place.doc_id", "place.text_key").agg(F.collect_set("place.line_no").alias("gone"))

    others = [F.col(f"`{name}`").alias(f"kept{i}") for i, name in enumerate(keep or [])]
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"), *others).alias("d")
    match = F.col("d.doc_id").eqNullSafe(F.col("g.doc_id")) & (F.col("d.text_key") == F.col("g.text_key"))
    joined = keyed.join(by_text.alias("g"), match, "left").select("d.doc_id", "text", "gone", *(f"kept{i}" for i in range(len(others))))
    kept = F.filter(F.split("text", "\n", -1), lambda line, at: ~F.array_contains("gone", at))
    return joined.select(
        "doc_id",
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("n_dropped"),
        *(F.col(f"kept{i}").alias(name) for i, name in enumerate(keep or [])),
    )
