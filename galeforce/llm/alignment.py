"""Which tokens of one vocabulary stand for which tokens of another, over a whole corpus.

Every text is encoded by a byte-level BPE vocabulary (A) and by a vocabulary of pieces (B); a token of A and
one of B are linked where their bytes overlap. Two passes read the texts:

1. Each task counts in how many of its texts each pair of ids is linked. The distinct pairs get a minimal
   perfect hash, which numbers n pairs from 0 to n - 1, so that counts are plain vectors: every task's vector
   is added to those of some others, and the sums to each other, until one is left.
2. Texts are aligned again and each link's count is looked up by its number. The pairs are kept in the order
   of their numbers to verify every look-up.

Batches of texts are aligned as one long run of bytes. No token of B reaches across the beginning of white
space, so B encodes each distinct piece of a batch once.
"""

from __future__ import annotations

import json
import pickle
import re
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from galeforce.llm.bpe import groups
from galeforce.llm.fragments import byte_letters
from galeforce.llm.shingles import mix
from galeforce.session import shared_work_dir

SHIFT = 16  # bits of a B id in a pair
SHARDS = 64  # pairs are hashed and counted by their A id in so many parts
BROADCAST_PAIRS = 4_000_000  # looked up in memory, 12 bytes each; more are joined
TOKEN_BYTES = 1_500_000  # of A ids that are aligned at a time
NUMBERS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")

# How the first vocabulary parts a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WHITE = " \t\n"
CUT = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+").findall
DIGITS = np.arange(1 << SHIFT).astype("S5").view(np.uint8).reshape(-1, 5)


class PerfectHash:
    """Numbers for distinct keys from 0 on, without gaps, in about four bits a key.

    Every key has a slot in a row of bits. Keys alone in their slot set its bit and are numbered by the bits before it;
    the others go on to the next, smaller row.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.rows: list[tuple[np.ndarray, np.ndarray]] = []
        start = 0
        while len(keys):
            size = 64 * (len(keys) // 48 + 1)
            slots = self.slots(keys, len(self.rows), size)
            alone = np.bincount(slots, minlength=size) == 1
            words = np.packbits(alone, bitorder="little").view("<u8")
            before = start + np.cumsum(np.bitwise_count(words), dtype=np.int64)
            self.rows.append((words, np.concatenate([[start], before[:-1]])))
            start = int(before[-1])
            keys = keys[~alone[slots]]

    @staticmethod
    def slots(keys: np.ndarray, row: int, size: int) -> np.ndarray:
        return (mix(keys.astype(np.uint64) + np.uint64((row + 1) << 40)) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; a key that wasn't there at first gets any number or -1."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for row, (words, before) in enumerate(self.rows):
            slots = self.slots(keys[left], row, 64 * len(words))
            word, bit = words[slots >> 6], (slots & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            lower = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[hit]] = (before[slots >> 6] + lower)[hit]
            left = left[~hit]
        return found


class PairCounts:
    """Counts of id pairs, by shard: a perfect hash, the pairs in its order and their counts."""

    def __init__(self, shards: dict[int, tuple[PerfectHash, np.ndarray, np.ndarray]]) -> None:
        self.shards = shards
        self.highest: dict[int, int] = {}
        for _, pairs, counts in shards.values():
            order = np.lexsort((counts, pairs >> SHIFT))
            self.highest.update(zip((pairs[order] >> SHIFT).tolist(), counts[order].tolist()))

    def of(self, pairs: np.ndarray) -> np.ndarray:
        found = np.zeros(len(pairs), np.int64)
        shard = (pairs >> SHIFT) % SHARDS
        for one in np.unique(shard).tolist():
            table, known, counts = self.shards[one]
            here = shard == one
            at = table.numbers(pairs[here])
            if not (known[at] == pairs[here]).all():
                raise LookupError("a pair of token ids was not there in the first pass")
            found[here] = counts[at]
        return found


class Aligned(NamedTuple):
    """The links of some texts, one after another.

    ``texts`` says where each text's links, groups, A tokens and B tokens begin, and where the last ones end. ``a`` and
    ``b`` are the token ids, and whether a group ends with each.
    """

    pairs: np.ndarray
    texts: np.ndarray
    a: tuple[np.ndarray, np.ndarray]
    b: tuple[np.ndarray, np.ndarray]


class Encoder:
    """Encodes texts by both vocabularies, with the space that they put before each."""

    def __init__(self, tokenizer_json: str, model: bytes) -> None:
        letters = byte_letters()
        named = json.loads(tokenizer_json)["model"]["vocab"]
        ranks = {bytes(map(letters.__getitem__, name)): i for name, i in named.items() if all(c in letters for c in name)}
        # Merges are numbered in their order, so ids are ranks; names of special tokens are no tokens here.
        special = {t["content"] for t in json.loads(tokenizer_json)["added_tokens"]}
        ranks = {token: i for token, i in ranks.items() if token.decode("utf-8", "replace") not in special}
        self.a = Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.sizes_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes_a[list(ranks.values())] = [len(token) for token in ranks]
        self.b = SentencePieceProcessor(model_proto=model)
        names = [self.b.id_to_piece(i).replace("\u2581", " ") for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(n[1:-1], 16)]) if self.b.is_byte(i) else n.encode() for i, n in enumerate(names)]
        self.sizes_b = np.array([len(token) for token in self.bytes_b])
        # A return may end a piece, so texts with one aren't cut.
        self.certain = not any(c in name.lstrip(WHITE) for name in names for c in WHITE)
        self.known: dict[str, bytes | None] = {}

    def pieces(self, texts: list[str]) -> list[bytes | None]:
        """Ids of each text by the second vocabulary; None where it changes the text."""
        parts = [CUT(text) if self.certain and "\r" not in text else [text] for text in texts]
        distinct = set().union(*parts)
        # What the last batch had is known; that bounds the memory.
        self.known = {piece: self.known[piece] for piece in distinct if piece in self.known}
        fresh = [piece for piece in distinct if piece not in self.known]
        # The letter keeps the model from putting a space of its own before the piece.
        for piece, (_, *ids) in zip(fresh, self.b.encode(["x" + piece for piece in fresh], num_threads=1), strict=True):
            same = b"".join(map(self.bytes_b.__getitem__, ids)) == piece.encode()
            self.known[piece] = np.array(ids, np.uint16).tobytes() if same else None
        found = [[self.known[piece] for piece in part] for part in parts]
        return [None if None in ids else b"".join(ids) for ids in found]

    def encode(self, texts: list[str | None]) -> tuple[list[bytes], list[bytes]]:
        """Token ids of each text as 16-bit numbers; none of either kind where the second vocabulary changes the text."""
        spaced = [" " + text if text else "" for text in texts]
        two = [ids or b"" for ids in self.pieces(spaced)]
        one = [np.array(self.a.encode_ordinary(text), np.uint16).tobytes() if ids else b"" for text, ids in zip(spaced, two, strict=True)]
        return one, two


def align_batch(batch: pa.RecordBatch, sizes: tuple[np.ndarray, np.ndarray]) -> Aligned:
    """Links of the texts whose token ids are in columns a and b; ``sizes`` has the bytes of every token."""
    ids = [batch.column(name).to_pylist() for name in ("a", "b")]
    a, b = (np.frombuffer(b"".join(some), np.uint16).astype(np.int64) for some in ids)
    ends_a, ends_b = np.cumsum(sizes[0][a]), np.cumsum(sizes[1][b])
    size = int(ends_a[-1]) if len(a) else 0
    at_a, at_b = np.zeros(size + 1, bool), np.zeros(size + 1, bool)
    at_a[ends_a], at_b[ends_b] = True, True
    # Between two neighbouring ends of either vocabulary lies what one token of each shares.
    ends = np.flatnonzero(at_a | at_b)
    before = [np.cumsum(at, dtype=np.int32)[ends - 1] for at in (at_a, at_b)]
    both = at_a & at_b
    starts = np.concatenate([[0], ends_a])[np.cumsum([0, *map(len, ids[0])]) // 2]
    texts = np.stack([np.searchsorted(where, starts, "right") for where in (ends, np.flatnonzero(both), ends_a, ends_b)])
    return Aligned(a[before[0]] << SHIFT | b[before[1]], texts, (a, both[ends_a]), (b, both[ends_b]))


def listed(found: Aligned) -> pa.Array:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
    (a, _), (b, _) = found.a, found.b
    last = [found.a[1], found.b[1]]
    closed = [np.concatenate([[0], np.flatnonzero(at) + 1]) for at in last]  # tokens up to the end of each group
    group_a, group_b = (np.cumsum(at) - at for at in last)
    rows = np.zeros((len(a) + len(b), 6), np.uint8)
    place_a, place_b = np.arange(len(a)) + closed[1][group_a], np.arange(len(b)) + closed[0][group_b + 1]
    rows[place_a, :5], rows[place_b, :5] = DIGITS[a], DIGITS[b]
    rows[place_a, 5], rows[place_b, 5] = np.where(last[0], ord("|"), ord(",")), np.where(last[1], ord(";"), ord(","))
    ends = found.texts[2] + found.texts[3]
    rows[ends[1:][ends[1:] > ends[:-1]] - 1, 5] = 0
    sizes = np.concatenate([[0], np.cumsum(np.count_nonzero(rows, axis=1))])
    flat = rows.ravel()
    buffers = [None, pa.py_buffer(sizes[ends].astype(np.int32)), pa.py_buffer(flat[flat != 0])]
    return pa.Array.from_buffers(pa.string(), len(ends) - 1, buffers)


def added(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs with the sums of their counts."""
    if not len(pairs):
        return pairs, counts
    order = np.argsort(pairs, kind="stable")
    pairs, counts = pairs[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
    return pairs[first], np.add.reduceat(counts, first)


def encoded(docs: DataFrame, files: tuple[str, bytes]) -> DataFrame:
    """id, a and b, the token ids of both vocabularies as 16-bit numbers."""
    vocabularies = docs.sparkSession.sparkContext.broadcast(files)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*vocabularies.value)
        for batch in groups(batches, "text"):
            ids = (pa.array(some, pa.binary()) for some in encoder.encode(batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *ids], names=["id", "a", "b"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, a binary, b binary")


def linked_pairs(tokens: DataFrame, shared) -> DataFrame:
    """shard, pair and docs, the number of texts that link it, a row per pair and task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in groups(batches, "a", TOKEN_BYTES):
            found = align_batch(batch, shared.value)
            text = np.repeat(np.arange(batch.num_rows), np.diff(found.texts[0]))
            once = np.unique(text << 2 * SHIFT | found.pairs) & ((1 << 2 * SHIFT) - 1)
            pairs, counts = added(np.concatenate([pairs, once]), np.concatenate([counts, np.ones(len(once), np.int64)]))
        for at in range(0, len(pairs), 100_000):
            part = slice(at, at + 100_000)
            columns = [pa.array((pairs[part] >> SHIFT) % SHARDS, pa.int32()), pa.array(pairs[part]), pa.array(counts[part])]
            yield pa.RecordBatch.from_arrays(columns, names=["shard", "pair", "docs"])

    return tokens.select("a", "b").mapInArrow(run, "shard int, pair long, docs long")


def hashed(partials: DataFrame) -> dict[int, tuple[PerfectHash, np.ndarray]]:
    """For every shard, the perfect hash of its distinct pairs and the pairs in its order."""

    def build(table: pa.Table) -> pa.Table:
        pairs = table.column("pair").to_numpy()
        numbers = PerfectHash(pairs)
        ordered = np.empty_like(pairs)
        ordered[numbers.numbers(pairs)] = pairs
        found = [table.column("shard")[:1], pa.array([pickle.dumps(numbers)]), pa.array([ordered.tobytes()])]
        return pa.table(found, names=["shard", "hash", "pairs"])

    distinct = partials.select("shard", "pair").distinct()
    rows = distinct.groupBy("shard").applyInArrow(build, "shard int, hash binary, pairs binary").collect()
    return {row["shard"]: (pickle.loads(row["hash"]), np.frombuffer(row["pairs"], np.int64)) for row in rows}


def summed(partials: DataFrame, hashes: dict[int, tuple[PerfectHash, np.ndarray]]) -> dict[int, np.ndarray]:
    """For every shard, the counts of its pairs in the order of their numbers: vectors added up as a tree."""
    shared = partials.sparkSession.sparkContext.broadcast({shard: (table, len(pairs)) for shard, (table, pairs) in hashes.items()})

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            shards, pairs, counts = (batch.column(c).to_numpy() for c in ("shard", "pair", "docs"))
            for shard in np.unique(shards).tolist():
                table, size = shared.value[shard]
                here = shards == shard
                vector = found.setdefault(shard, np.zeros(size, np.int64))
                np.add.at(vector, table.numbers(pairs[here]), counts[here])
        columns = [pa.array(list(found), pa.int32()), pa.array([v.tobytes() for v in found.values()], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["shard", "vector"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(v.as_buffer(), np.int64) for v in table.column("vector"))
        return pa.table([table.column("shard")[:1], pa.array([total.tobytes()], pa.binary())], names=["shard", "vector"])

    kind = "shard int, vector binary"
    branches = int(partials.rdd.getNumPartitions() ** 0.5) + 1
    parts = partials.mapInArrow(vectors, kind).withColumn("branch", F.pmod(F.spark_partition_id(), F.lit(branches)))
    sums = parts.groupBy("shard", "branch").applyInArrow(add, kind).groupBy("shard").applyInArrow(add, kind)
    return {row["shard"]: np.frombuffer(row["vector"], np.int64) for row in sums.collect()}


def align(docs: DataFrame, tokenizer_file: str, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, NUMBERS and ``groups``.

    Byte positions where tokens of both vocabularies end cut them into groups, listed as ``a1,a2|b1;a3|b2,b3``. ``n_best``
    counts the links whose pair is linked in as many texts as any with the same A id, ``count_sum`` adds up the numbers
    of texts over all links. Names of special tokens are plain text. A text that is null or empty, or that either
    vocabulary changes, has no tokens: zeros and empty groups. Other columns are ignored.
    """
    spark = docs.sparkSession
    shared_work_dir(spark)
    files = Path(tokenizer_file).read_text(encoding="utf-8"), Path(model_file).read_bytes()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    tokens = encoded(rows, files).checkpoint()
    encoder = Encoder(*files)
    sizes = encoder.sizes_a, encoder.sizes_b
    partials = linked_pairs(tokens, spark.sparkContext.broadcast(sizes)).checkpoint()
    if partials.select("pair").distinct().count() > BROADCAST_PAIRS:
        return joined(tokens, spark.sparkContext.broadcast((sizes, None)), partials).withColumnRenamed("id", id_col)
    hashes = hashed(partials)
    sums = summed(partials, hashes)
    counts = PairCounts({shard: (*hashes[shard], sums[shard]) for shard in hashes})
    found = tokens.mapInArrow(described(spark.sparkContext.broadcast((sizes, counts))), description(rows))
    return found.drop("pairs").withColumnRenamed("id", id_col)


def description(rows: DataFrame) -> str:
    numbers = ", ".join(f"{n} long" for n in NUMBERS)
    return f"id {rows.schema['id'].dataType.simpleString()}, {numbers}, groups string, pairs array<long>"


def described(shared, with_pairs: bool = False):
    """A function that turns token ids into their numbers and groups, and their links if asked for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, counts = shared.value
        for batch in groups(batches, "a", TOKEN_BYTES):
            found = align_batch(batch, sizes)
            numbers = [np.diff(found.texts[i]) for i in (2, 3, 1, 0)]
            if counts:
                distinct, which = np.unique(found.pairs, return_inverse=True)
                docs = counts.of(distinct)
                best = docs == np.array([counts.highest[a] for a in (distinct >> SHIFT).tolist()], np.int64)
                sums = [np.concatenate([[0], np.cumsum(some[which], dtype=np.int64)]) for some in (best, docs)]
                numbers += [np.diff(s[found.texts[0]]) for s in sums]
            else:
                numbers += [np.zeros(batch.num_rows, np.int64)] * 2
            links = pa.nulls(batch.num_rows, pa.list_(pa.int64()))
            if with_pairs:
                links = pa.ListArray.from_arrays(found.texts[0].astype(np.int32), found.pairs)
            columns = [batch.column("id"), *(pa.array(n, pa.int64()) for n in numbers), listed(found), links]
            yield pa.RecordBatch.from_arrays(columns, names=["id", *NUMBERS, "groups", "pairs"])

    return run


def joined(tokens: DataFrame, shared, partials: DataFrame) -> DataFrame:
    """The result of :func:`align` where there are too many pairs for memory: links are joined with their counts."""
    counts = partials.groupBy("pair").agg(F.sum("docs").alias("docs"))
    highest = counts.groupBy(F.shiftright("pair", SHIFT).alias("a")).agg(F.max("docs").alias("highest"))
    counts = counts.join(highest, F.shiftright("pair", SHIFT) == F.col("a")).select("pair", "docs", (F.col("docs") == F.col("highest")).alias("best"))
    found = tokens.mapInArrow(described(shared, with_pairs=True), description(tokens))
    found = found.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    links = found.select("row", F.explode("pairs").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("n"))
    sums = links.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("docs") * F.col("n")).alias("count_sum")
    )
    found = found.drop("n_best", "count_sum", "pairs").join(sums, "row", "left").na.fill(0, ["n_best", "count_sum"])
    return found.select("id", *NUMBERS, "groups")
