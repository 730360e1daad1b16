"""Near-duplicate documents by MinHash and an LSH forest.

1. Documents with the same shingle set are one class; from here on a class counts once, so a text that
   was copied a million times costs no more than its first copy.
2. Each class has a MinHash signature. Every tree of the forest sorts all signatures by its own order of
   the signature's values: the neighbours of a signature are those with which it shares the longest
   prefix, which is short where signatures are sparse and long inside dense regions.
3. Neighbours whose signatures agree enough are candidates, confirmed on their full sets: first each
   class's most similar ones, then every candidate that would still join two groups.
4. In a crowd of similar texts, such as copies of one original that were each edited on their own, a
   class has more similar ones than neighbours. Where a crowd is still in several groups, all its
   classes are compared with the one that has the most links, and then those outside its largest group
   with the whole crowd, on their full sets.

Steps 1 to 3 are linear in the number of documents. So is step 4 where one original links a crowd; each
class that stays outside its crowd's largest group is compared with all of the crowd, by blocks, and only
links that join groups are put out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galeforce.llm.shingles import shingle_set
from galeforce.operators.graph import connected_components
from galeforce.session import compact, shared_work_dir

SIGNATURE = 128  # values, one byte each
TREES = 10
NEIGHBOURS = 8  # on either side, in each tree
# A pair at the limit agrees in that share of the values, give or take 0.035; this is three times less.
SLACK = 0.11
# The same for pairs as far apart as two partners of one document can be.
WIDE_SLACK = 0.13
FIRST = 2  # candidates of each class that are confirmed before the others
BLOCK = 500_000  # shingles of a crowd that are compared together, each text counting FIXED more
FIXED = 200
COLUMNS = 2048  # shingles counted in one matrix product

_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(0, 2**32, SIGNATURE, dtype=np.uint32) | np.uint32(1)
_ORDERS = [_RANDOM.permutation(SIGNATURE) for _ in range(TREES)]


def signature(shingles: np.ndarray) -> bytes:
    """One byte of each of SIGNATURE minimal hashes."""
    least = np.full(SIGNATURE, 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 4096):
        hashed = short[at : at + 4096] * _FACTORS[:, None]
        hashed ^= hashed >> np.uint32(15)
        hashed *= np.uint32(0x2C1B3C6D)
        np.minimum(least, hashed.min(axis=1), out=least)
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8).tobytes()


def describe(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, class_key (equal for equal shingle sets) and signature of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), size) for text in batch.column("text")]
            columns = [
                batch.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array([signature(s) for s in sets], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "class_key", "signature"])

    schema = "doc_id long, n_shingles long, class_key binary, signature binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def forest_candidates(classes: DataFrame, limit: float) -> DataFrame:
    """Pairs of classes (a < b) that are neighbours in a tree and agree in a share of ``limit`` or more of the values.

    ``agreed`` is that share; ``full`` says that they are the last neighbours looked at, so either may have more.
    """

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8)
            values = values.reshape(-1, SIGNATURE)
            for tree, order in enumerate(_ORDERS):
                keys = [row.tobytes() for row in values[:, order]]
                columns = [pa.array([tree] * len(keys), pa.int32()), pa.array(keys, pa.binary()), batch.column("class")]
                yield pa.RecordBatch.from_arrays(columns, names=["tree", "key", "class"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = np.empty((0, SIGNATURE), np.uint8)
        ids = trees = np.empty(0, np.int64)
        for batch in batches:
            old = len(ids)
            fresh = np.frombuffer(b"".join(batch.column("key").to_pylist()), np.uint8).reshape(-1, SIGNATURE)
            values = np.concatenate([values, fresh])
            ids = np.concatenate([ids, batch.column("class").to_numpy()])
            trees = np.concatenate([trees, batch.column("tree").to_numpy()])
            found = []
            for lag in range(1, NEIGHBOURS + 1):
                start = max(0, old - lag)  # pairs of two rows carried over are known
                later = slice(start + lag, None)
                earlier = slice(start, max(start, len(ids) - lag))
                agreed = (values[later] == values[earlier]).mean(axis=1)
                near = (agreed >= limit) & (trees[later] == trees[earlier])
                found.append((ids[later][near], ids[earlier][near], agreed[near], np.full(near.sum(), lag == NEIGHBOURS)))
            one, two, agreed, full = map(np.concatenate, zip(*found, strict=True))
            columns = [np.minimum(one, two), np.maximum(one, two), agreed, full]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b", "agreed", "full"])
            values, ids, trees = values[-NEIGHBOURS:], ids[-NEIGHBOURS:], trees[-NEIGHBOURS:]

    planted = classes.select("class", "signature").mapInArrow(plant, "tree int, key binary, class long")
    ordered = planted.repartitionByRange("tree", "key", "class").sortWithinPartitions("tree", "key", "class")
    pairs = ordered.mapInArrow(walk, "a long, b long, agreed double, full boolean")
    return pairs.where("a < b").groupBy("a", "b").agg(F.max("agreed").alias("agreed"), F.max("full").alias("full"))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets have a Jaccard similarity of ``percent`` or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (one, two))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    first = sets.select(F.col("class").alias("src"), F.col("shingles").alias("set_a"))
    second = sets.select(F.col("class").alias("dst"), F.col("shingles").alias("set_b"))
    both = pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")).join(first, "src").join(second, "dst")
    return both.select("src", "dst", "set_a", "set_b").mapInArrow(run, "src long, dst long")


def joining_links(one: list[np.ndarray], two: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For each set of ``one`` and of ``two``, the first of all (``one``, then ``two``) that links between them lead to."""
    places = [np.repeat(np.arange(len(sets)), [len(s) for s in sets]) for sets in (one, two)]
    flat = [np.concatenate(sets) for sets in (one, two)]
    common = np.intersect1d(*flat)
    shared = np.zeros((len(one), len(two)), np.float32)
    at = [np.searchsorted(common, f) for f in flat]
    known = [np.flatnonzero(common[np.minimum(a, len(common) - 1)] == f) if len(common) else a[:0] for a, f in zip(at, flat, strict=True)]
    columns = [a[k] for a, k in zip(at, known, strict=True)]
    rows = [p[k] for p, k in zip(places, known, strict=True)]
    orders = [np.argsort(c, kind="stable") for c in columns]
    columns, rows = ([x[o] for x, o in zip(some, orders, strict=True)] for some in (columns, rows))
    for start in range(0, len(common), COLUMNS):
        held = []
        for column, row, sets in zip(columns, rows, (one, two), strict=True):
            part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
            held.append(np.zeros((len(sets), COLUMNS), np.float32))
            held[-1][row[part], column[part] - start] = 1
        shared += held[0] @ held[1].T
    sizes = [np.array([len(s) for s in sets], np.float64) for sets in (one, two)]
    linked = 100 * shared >= percent * (sizes[0][:, None] + sizes[1] - shared)

    first, second = np.arange(len(one)), np.arange(len(one), len(one) + len(two))
    far = len(one) + len(two)
    while True:
        new_first = np.minimum(first, np.where(linked, second, far).min(axis=1))
        new_second = np.minimum(second, np.where(linked, new_first[:, None], far).min(axis=0))
        if (new_first == first).all() and (new_second == second).all():
            return first, second
        first, second = new_first, new_second


def compared(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (src, dst) that join all classes of ``members`` which links of a loose one join.

    ``members`` has crowd, class, n_shingles and loose. Each loose class is compared with all others of its crowd. Both
    kinds are dealt into blocks, and every two blocks of which one is loose meet in a group of their own.
    """

    def run(table: pa.Table) -> pa.Table:
        ids = table.column("class").to_numpy()
        found = [np.frombuffer(s.as_buffer(), np.uint64) for s in table.column("shingles").combine_chunks()]
        block = table.column("block").to_numpy()
        one, two = (np.flatnonzero(block == table.column(c)[0].as_py()) for c in ("one", "two"))
        if not len(one) or not len(two):
            return pa.table({"src": pa.array([], pa.int64()), "dst": pa.array([], pa.int64())})
        lead = np.concatenate(joining_links([found[i] for i in one], [found[i] for i in two], percent))
        both = ids[np.concatenate([one, two])]
        joined = both != both[lead]
        return pa.table({"src": both[joined], "dst": both[lead][joined]})

    def blocks(loose: bool) -> Column:
        weight = F.sum(F.when(F.col("loose") == loose, F.col("n_shingles") + FIXED))
        return F.coalesce(F.ceil(weight / BLOCK), F.lit(0)).cast("int")

    sizes = members.groupBy("crowd").agg(blocks(True).alias("n_loose"), blocks(False).alias("n_rest"))
    dealt = members.join(sizes.where("n_loose > 0"), "crowd").withColumn("hash", F.xxhash64("class"))
    block = F.expr("if(loose, pmod(hash, n_loose), n_loose + pmod(hash, n_rest))").cast("int")
    others = F.expr("sequence(0, if(loose, n_loose + n_rest, n_loose) - 1)")
    dealt = dealt.select("crowd", "class", block.alias("block"), others.alias("others")).join(sets, "class")
    meeting = dealt.select("crowd", "class", "shingles", "block", F.explode("others").alias("other"))
    meeting = meeting.select("*", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    return meeting.groupBy("crowd", "one", "two").applyInArrow(run, "src long, dst long")


def widened(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (node, component) after ``links`` (src, dst) between any classes; one without a row is its own group."""
    label = groups.select("node", "component")
    joined = links.join(label.toDF("src", "group_a"), "src", "left").join(label.toDF("dst", "group_b"), "dst", "left")
    joined = joined.select(F.coalesce("group_a", "src").alias("src"), F.coalesce("group_b", "dst").alias("dst"))
    joined = compact(joined.where("src != dst").distinct())
    if joined.isEmpty():
        return label
    wider = connected_components(label.select("node").limit(0), joined).toDF("component", "wider")
    # Spark can split a large group in this join, as it couldn't in a full one.
    known = label.join(wider, "component", "left").select("node", F.coalesce("wider", "component").alias("component"))
    alone = wider.join(label.select("component").distinct(), "component", "left_anti").toDF("node", "component")
    return known.unionByName(alone)


def join_crowds(groups: DataFrame, links: DataFrame, pairs: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``groups`` with all links inside crowds: classes with more similar ones than ``pairs`` has."""

    def grouped(members: DataFrame) -> DataFrame:
        return members.join(groups.toDF("class", "found"), "class", "left").withColumn("component", F.coalesce("found", "class")).drop("found")

    crowded = compact(grouped(pairs.where("full").select(F.explode(F.array("a", "b")).alias("class")).distinct()))
    ends = crowded.select("class", "component")
    between = pairs.join(ends.toDF("a", "src"), "a").join(ends.toDF("b", "dst"), "b").where("src != dst")
    between = compact(between.select("src", "dst").distinct())
    if between.isEmpty():
        return groups
    crowds = connected_components(between.select(F.col("src").alias("node")).limit(0), between).toDF("component", "crowd")
    sized = classes.select("class", "n_shingles")
    members = compact(crowded.join(crowds, "component").join(sized, "class").select("crowd", "class", "n_shingles"))

    degrees = links.select(F.explode(F.array("src", "dst")).alias("class")).groupBy("class").agg(F.count("*").alias("links"))
    known = members.join(degrees, "class", "left")
    most = known.groupBy("crowd").agg(F.max(F.struct(F.coalesce("links", F.lit(0)), "class")).alias("most"))
    hubs = members.join(most, "crowd").withColumn("loose", F.col("class") == F.col("most.class")).drop("most")
    groups = compact(widened(groups, compact(compared(hubs, sets, percent))))

    members = compact(grouped(members))
    counts = members.groupBy("crowd", "component").agg(F.count("*").alias("n"))
    largest = counts.groupBy("crowd").agg(F.max(F.struct("n", "component")).alias("largest"))
    rest = members.join(largest, "crowd").withColumn("loose", F.col("component") != F.col("largest.component"))
    return widened(groups, compact(compared(rest.drop("largest", "component"), sets, percent)))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text).

    Documents are linked when their sets of ``size``-word shingles overlap by ``percent`` of their union;
    component_id is the smallest doc_id that links lead to. A text without words is linked with nothing,
    nor is a row without doc_id, whose component_id is null. Rows that share a doc_id are one document in
    the links. Other columns are ignored.
    """
    shared_work_dir(docs.sparkSession)
    described = describe(docs, size).checkpoint()
    linked = described.where("n_shingles > 0 and doc_id is not null")
    classes = linked.groupBy("class_key").agg(
        F.min("doc_id").alias("class"), F.any_value("signature").alias("signature"), F.any_value("n_shingles").alias("n_shingles")
    )
    classes = compact(classes)
    # Two partners of one document differ by twice the limit at most.
    pairs = compact(forest_candidates(classes, 2 * percent / 100 - 1 - WIDE_SLACK))
    candidates = pairs.where(F.col("agreed") >= percent / 100 - SLACK).drop("full")

    # Full sets only of documents that stand for a class with candidates or in a crowd.
    active = pairs.where((F.col("agreed") >= percent / 100 - SLACK) | F.col("full"))
    active = active.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = shingle_sets(docs.join(active, "doc_id", "left_semi"), size)
    sets = sets.join(linked.select(F.col("doc_id").alias("class"), "class_key").distinct(), ["class", "class_key"])
    sets = sets.dropDuplicates(["class"]).select("class", "shingles").checkpoint()

    ends = candidates.withColumn("end", F.explode(F.array("a", "b")))
    best = Window.partitionBy("end").orderBy(F.desc("agreed"), "a", "b")
    first = ends.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= FIRST)
    links = compact(confirmed(first.select("a", "b").distinct(), sets, percent))
    nodes = classes.select(F.col("class").alias("node"))
    groups = connected_components(nodes.limit(0), links)

    # What would still join two groups.
    label = groups.select("node", "component")
    rest = (
        candidates.join(label.toDF("a", "group_a"), "a", "left")
        .join(label.toDF("b", "group_b"), "b", "left")
        .where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b"))
    )
    groups = compact(widened(groups, confirmed(rest.select("a", "b"), sets, percent)))
    groups = join_crowds(groups, links, pairs, classes, sets, percent).toDF("class", "component")
    named = classes.join(groups, "class", "left").select("class_key", F.coalesce("component", "class").alias("found"))
    return (
        described.join(named, "class_key", "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("found")).otherwise(F.col("doc_id")))
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
    )


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """class, class_key and shingles (sorted 64-bit hashes) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = [shingle_set(text.as_py(), size).tobytes() for text in part.column("text")]
                keys = [xxhash.xxh3_128_digest(s) for s in sets]
                columns = [part.column("doc_id"), pa.array(keys, pa.binary()), pa.array(sets, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["class", "class_key", "shingles"])

    named = docs.select(F.col("doc_id").cast("long"), "text")
    return named.mapInArrow(run, "class long, class_key binary, shingles binary")
