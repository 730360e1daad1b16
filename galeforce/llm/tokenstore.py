"""Token-id files: ids transposed into byte planes, each plane compressed on its own.

Documents are laid out in ascending id order. A chunk holds whole documents; its ids are cut into
blocks of BLOCK_IDS, each block is transposed into four byte planes (all lowest bytes, then the next
...), and each plane is one zstandard frame. The high planes are nearly constant and vanish. A folder
holds ``chunks`` (planes, document ids and lengths) and ``index`` (where each chunk begins and how many
ids it has), both written and committed by Spark, so a lost executor only repeats its own chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galeforce.llm.fragments import piece_encoder

BLOCK_IDS = 65_536
CHUNK_IDS = 1_000_000
CHUNKS = (
    "shard int, chunk int, n_ids long, doc_ids array<long>, lengths array<long>, planes array<binary>"
)


def to_planes(ids: bytes) -> list[bytes]:
    """Compressed byte planes, four per block, of little-endian 32-bit ids."""
    squeeze = zstandard.ZstdCompressor(level=1).compress
    grid = np.frombuffer(ids, dtype=np.uint8).reshape(-1, 4)
    return [
        squeeze(grid[at : at + BLOCK_IDS, plane].tobytes())
        for at in range(0, len(grid), BLOCK_IDS)
        for plane in range(4)
    ]


def from_planes(planes: list[bytes], n_ids: int) -> bytes:
    """The ids that ``to_planes`` took."""
    expand = zstandard.ZstdDecompressor().decompress
    grid = np.empty((n_ids, 4), dtype=np.uint8)
    for i, plane in enumerate(planes):
        at = i // 4 * BLOCK_IDS
        grid[at : at + BLOCK_IDS, i % 4] = np.frombuffer(expand(plane), dtype=np.uint8)
    return grid.tobytes()


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int) -> None:
    """Encode every whole text of ``docs`` (doc_id, text), end it with ``end_id`` and write ``folder``.

    A null text has only the end id. Rows without a doc_id come first, rows that share one stand
    together. Other columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, chunk = piece_encoder(vocabulary.value), TaskContext.get().partitionId(), 0
        ids: list[bytes] = []
        doc_ids: list[int | None] = []
        size = 0

        def closed() -> pa.RecordBatch:
            row = {
                "shard": shard,
                "chunk": chunk,
                "n_ids": size // 4,
                "doc_ids": doc_ids,
                "lengths": [len(x) // 4 for x in ids],
                "planes": to_planes(b"".join(ids)),
            }
            return pa.RecordBatch.from_pylist([row], schema=layout)

        for batch in batches:
            texts = batch.column("text")
            for row, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                ids.append(encoder.encode(texts[row].as_py()) + end)
                doc_ids.append(doc_id)
                size += len(ids[-1])
                if size >= 4 * CHUNK_IDS:
                    yield closed()
                    chunk, ids, doc_ids, size = chunk + 1, [], [], 0
        if ids:
            yield closed()

    layout = pa.schema(
        [
            ("shard", pa.int32()),
            ("chunk", pa.int32()),
            ("n_ids", pa.int64()),
            ("doc_ids", pa.list_(pa.int64())),
            ("lengths", pa.list_(pa.int64())),
            ("planes", pa.list_(pa.binary())),
        ]
    )
    # The text's hash keeps rows that share an id apart, so they can't pile up in one task.
    keyed = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
    ordered = keyed.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    chunks = ordered.select("doc_id", "text").mapInArrow(pack, CHUNKS)
    chunks.write.option("compression", "none").parquet(f"{folder}/chunks")

    # One row per shard is summed in order: as many as the write had tasks, whatever the rows.
    written = docs.sparkSession.read.parquet(f"{folder}/chunks").select("shard", "chunk", "n_ids")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = written.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    shards = shards.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shard_start"))
    within = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("shard_start") + F.coalesce(F.sum("n_ids").over(within), F.lit(0))
    index = written.join(shards, "shard").select("shard", "chunk", start.alias("start"), "n_ids")
    index.write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids (little-endian 32-bit, end id included)."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                ids = from_planes(row["planes"], row["n_ids"])
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                pieces = [ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                columns = [row["doc_ids"], row["start"] + starts, pieces]
                kinds = [pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "start", "ids"]
                )

    index = spark.read.parquet(f"{folder}/index").drop("n_ids")
    chunks = spark.read.parquet(f"{folder}/chunks").join(index, ["shard", "chunk"])
    return chunks.mapInArrow(unpack, "doc_id long, start long, ids binary")
