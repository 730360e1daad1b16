"""Reading one large CSV file with many tasks, although quoted values may hold line ends.

Whether a line end is quoted depends on the number of quotes before it in the file. So the file is read twice,
both times in blocks of lines: first to count the quotes of every block, which gives the state in which each
block begins; then to put the lines of each record together. The parts of records that reach across blocks are
joined afterwards: at most two for each block, however large the file.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BLOCK_BYTES = 128 * 1024 * 1024
BATCH_CHARACTERS = 4_000_000


HEADER, HEAD, TAIL = 3, 1, 2  # kinds of text that are no whole data record


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of sorted lines. ``kind`` is 0 for a whole one, HEAD and TAIL for parts at either end of a block."""
    kinds = {"path": pa.string(), "block": pa.int64(), "kind": pa.int32(), "record": pa.string()}
    found: list[tuple] = []
    size = 0
    place, lines, quoted, kind, heading = None, [], False, 0, False

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds.values())], names=list(kinds))

    for rows in batches:
        columns = (rows.column(c).to_pylist() for c in ("path", "block", "opens", "value"))
        for path, block, opens, value in zip(*columns, strict=True):
            if (path, block) != place:
                if lines:
                    found.append((*place, kind or TAIL, "\n".join(lines)))
                place, lines, quoted, kind, heading = (path, block), [], opens, HEAD * opens, block == 0
            lines.append(value)
            quoted ^= value.count('"') % 2 == 1
            size += len(value) + 1
            if not quoted:
                record = "\n".join(lines).removesuffix("\r")
                if record or kind:
                    found.append((*place, HEADER if heading else kind, record))
                    heading = False
                lines, kind = [], 0
        if size > BATCH_CHARACTERS and found:
            yield batch()
            found, size = [], 0
    if lines:
        found.append((*place, kind or TAIL, "\n".join(lines)))
    if found:
        yield batch()


def read_records(spark: SparkSession, paths: list[str], block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """path and record, the text of every data record of CSV files with a header; blank lines are left out.

    Lines end in a line feed, with or without a carriage return. A quote that is never closed makes the rest of its file
    one record.
    """
    # Both readings must cut files into the same blocks, whatever the size of the cluster then; a session of its own fixes that.
    own = spark.newSession()
    own.conf.set("spark.sql.files.maxPartitionBytes", str(block_bytes))
    own.conf.set("spark.sql.files.minPartitionNum", "1")
    own.conf.set("spark.sql.files.openCostInBytes", "0")
    lines = own.read.option("lineSep", "\n").option("pathGlobFilter", "*").text(paths)
    lines = lines.select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    # One small row per block of BLOCK_BYTES.
    blocks = lines.groupBy("path", "block").agg((F.sum(quotes) % 2).alias("odd"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    opens = F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2 == 1
    opened = lines.join(F.broadcast(blocks.select("path", "block", opens.alias("opens"))), ["path", "block"])
    found = opened.select("path", "block", "opens", "value").mapInArrow(_records, "path string, block long, kind int, record string")

    parts = found.where(F.col("kind").isin(HEAD, TAIL))
    begun = F.last(F.when(F.col("kind") == TAIL, F.col("block")), ignorenulls=True)
    parts = parts.withColumn("begun", begun.over(Window.partitionBy("path").orderBy("block", "kind")))
    ordered = F.array_sort(F.collect_list(F.struct("block", "kind", "record")))
    joined = parts.groupBy("path", "begun").agg(F.array_join(F.transform(ordered, lambda p: p["record"]), "\n").alias("record"))
    return found.where("kind = 0").select("path", "record").unionByName(joined.select("path", "record"))


def read_split(spark: SparkSession, paths: list[str], schema: StructType, options: dict[str, str], block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The columns of ``schema`` and ``path`` for every data record, parsed with the ``options`` of Spark's CSV reader."""
    row = F.from_csv("record", F.lit(schema.simpleString()[7:-1].replace(":", " ")), options)
    # A generator parses each record once; the parsed row's fields, taken as columns, would each parse it again.
    found = read_records(spark, paths, block_bytes).select(F.inline(F.array(row)), "path")
    # The first of the two gives the result its session.
    return spark.createDataFrame([], found.schema).unionByName(found)
