"""CSV folders in, CSV folders out.

Extract files are plain CSV with a header. Values can hold quotes, commas, line breaks, padding
and non-ASCII letters, and an empty string must stay distinct from a missing value, so every read
and write here uses one set of options that round-trips all of these:

* quotes are escaped by doubling them, and quoted fields may span lines (``multiLine``);
* nothing is trimmed;
* a missing value is written as an empty unquoted field and an empty string as ``""``;
  on reading, ``nullValue`` is set to a character that never occurs so that only unquoted empty
  fields become null;
* timestamps keep microseconds.

``multiLine`` keeps each file in one task, because a quoted line break can only be found by
reading from the start. Files above LARGE_FILE bytes are read by many tasks each (``split_csv``), which
takes more passes over them; written tables are cut into files of FILE_ROWS rows, so that reading them
back needs no such effort.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator
from functools import reduce

import pandas as pd
import pyarrow.fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from galeforce.sources import split_csv
from galeforce.sources.split_csv import read_split

# The functions this module runs inside Python tasks are shipped by value, so executors need only
# pyspark, pandas and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(split_csv)

LARGE_FILE = 512 * 1024 * 1024
FILE_ROWS = 500_000
NEVER = "\u0001"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": NEVER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "pathGlobFilter": "*.csv",
    "recursiveFileLookup": "false",
}

PARSE_OPTIONS = {k: v for k, v in READ_OPTIONS.items() if k not in ("header", "multiLine", "pathGlobFilter", "recursiveFileLookup")}

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

def _first_record(chunk: bytes) -> list[str]:
    text = chunk.decode("utf-8", errors="replace").lstrip("\ufeff")
    for record in csv.reader(io.StringIO(text)):
        return record
    return []


def _read_first_record(stream, size: int) -> list[str]:
    """The first record of an open file, read in steps of ``size`` bytes until it is complete."""
    text = b""
    while more := stream.read(size):
        text += more
        # Outside quotes, the record ends at the first line end.
        ends = (m.start() for m in re.finditer(rb"[\r\n]", text))
        if any(text.count(b'"', 0, end) % 2 == 0 and text[:end].strip() for end in ends):
            break
    return _first_record(text)


def _header(path: str, size: int) -> list[str]:
    """The first record of a file on any file system pyarrow can reach."""
    if path.startswith("file:"):
        with open(re.sub(r"^file:(//)?", "", path), "rb") as stream:
            return _read_first_record(stream, size)
    filesystem, inner = pafs.FileSystem.from_uri(path)
    with filesystem.open_input_stream(inner) as stream:
        return _read_first_record(stream, size)


def literal_path(path: str) -> str:
    """A path that Spark takes as it is, although it reads paths as patterns."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def file_headers(spark: SparkSession, folder: str | list[str], glob: str = "*.csv", probe_bytes: int = 65536) -> DataFrame:
    """(path, length, names) for every matching file directly in ``folder`` or list of files: its bytes and its header record.

    Files are listed by the ``binaryFile`` source with its content column pruned, so listing
    reads no data; each task then reads only the first record of its files. The result is one
    small row per file.
    """
    listing = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("path", "length")

    def heads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names = [_header(p, probe_bytes) for p in batch["path"]]
            yield batch.assign(names=names)

    return listing.mapInPandas(heads, "path string, length long, names array<string>")


class DataFile(str):
    """The path of a file, and whether it is large."""

    large = False


def _layouts(spark: SparkSession, folder: str | list[str], glob: str) -> dict[tuple[str, ...], list[DataFile]]:
    """Files grouped by header layout (names as written). One small row per file is collected."""
    grouped: dict[tuple[str, ...], list[DataFile]] = {}
    for row in file_headers(spark, folder, glob).collect():
        file = DataFile(row["path"])
        file.large = row["length"] > LARGE_FILE
        grouped.setdefault(tuple(row["names"]), []).append(file)
    if not grouped:
        raise FileNotFoundError(f"no {glob} files directly in {folder}")
    return grouped


def _read_layouts(
    spark: SparkSession,
    layouts: dict[tuple[str, ...], list[DataFile]],
    required: list[str],
    out_names: list[str],
    multi_line: bool,
) -> DataFrame:
    """Scan the files picking ``required`` by name; stack the scans by name.

    Layouts that hold the same number of columns and the wanted columns at the same positions
    (headers that differ only in case or in other columns) share one scan.
    """
    scans: dict[tuple[bool, int, tuple[int, ...]], list[str]] = {}
    for names, paths in layouts.items():
        position = {n.strip().upper(): i for i, n in enumerate(names)}
        places = tuple(position[r.upper()] for r in required)
        for path in paths:
            scans.setdefault((multi_line and path.large, len(names), places), []).append(literal_path(path))
    parts = []
    for (large, width, positions), paths in scans.items():
        # Filled for rows that have more or fewer values than the header, which could not be bound.
        broken = StructField("_broken", StringType())
        schema = StructType([*(StructField(f"_c{i}", StringType()) for i in range(width)), broken])
        if large:
            df = read_split(spark, paths, schema, {**PARSE_OPTIONS, "columnNameOfCorruptRecord": "_broken"})
        else:
            df = (
                spark.read.options(**READ_OPTIONS)
                .option("pathGlobFilter", "*")
                .option("multiLine", str(multi_line).lower())
                .option("enforceSchema", "true")
                .option("columnNameOfCorruptRecord", "_broken")
                .schema(schema)
                .csv(paths)
                .withColumn("path", F.col("_metadata.file_path"))
            )
        # Naming a value keeps a data column in the scan, which Spark needs even for counting rows.
        value = F.coalesce(F.concat(F.lit(", first value "), "_c0"), F.lit(""))
        message = F.concat(F.lit("a row has more or fewer values than the header in "), "path", value)
        df = df.where(F.when(F.col("_broken").isNull(), True).otherwise(F.raise_error(message).cast("boolean")))
        parts.append(df.select(*[F.col(f"_c{i}").alias(o) for i, o in zip(positions, out_names)]))
    return reduce(DataFrame.unionByName, parts)


def read_text_folder(spark: SparkSession, folder: str, multi_line: bool = True, glob: str = "*.csv") -> DataFrame:
    """Every ``*.csv`` directly in ``folder``, all columns as text, names in upper case.

    All files must carry the same column names, in any case and any order. Headers are read first;
    files whose names differ from the most common set make the read fail, naming them. Columns
    bind by name, in the order of the most common layout.
    """
    layouts = _layouts(spark, folder, glob)
    by_set: dict[frozenset[str], list[tuple[str, ...]]] = {}
    for names in layouts:
        by_set.setdefault(frozenset(n.strip().upper() for n in names), []).append(names)
    def files(key: frozenset[str]) -> list[str]:
        return [p for names in by_set[key] for p in layouts[names]]

    common = max(by_set, key=lambda k: len(files(k)))
    odd = sorted(p for key in by_set if key != common for p in files(key))
    if odd:
        raise ValueError(f"CSV files whose columns differ from {sorted(common)}: {odd}")
    first_layout = max(by_set[common], key=lambda names: len(layouts[names]))
    order = [n.strip().upper() for n in first_layout]
    return _read_layouts(spark, layouts, order, order, multi_line)


def read_by_header(
    spark: SparkSession,
    folder: str | list[str],
    required: list[str],
    output_names: list[str] | None = None,
    glob: str = "*.csv",
    multi_line: bool = True,
) -> DataFrame:
    """Read files whose headers differ in case, order and extra columns, binding ``required`` by name.

    Files are grouped by header layout (read from each file's first line); each layout is scanned
    once by Spark's CSV reader with its own column positions, the required columns are picked by
    name in any case, and the layouts are stacked by name. A file lacking a required column makes
    the read fail before any data is scanned, naming the file. ``folder`` may also be a list of files.
    """
    out_names = output_names or required
    layouts = _layouts(spark, folder, glob)
    wanted = {r.upper() for r in required}
    missing = sorted(p for names, paths in layouts.items() for p in paths if not wanted <= {n.strip().upper() for n in names})
    if missing:
        raise ValueError(f"CSV files lacking a required column of {required}: {missing}")
    return _read_layouts(spark, layouts, required, out_names, multi_line)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` with a header, replacing what ``path`` held.

    Spark commits the job by writing ``_SUCCESS`` after every part file is in place, so a folder
    without it is an unfinished write. ``single_file`` is only for small reports.
    """
    out = df.coalesce(1) if single_file else df
    rows = 0 if single_file else FILE_ROWS  # 0 sets no limit
    out.write.mode("overwrite").options(**WRITE_OPTIONS, maxRecordsPerFile=rows).csv(path)


def read_typed_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a written folder back with declared types, failing on any record that does not fit."""
    return (
        spark.read.options(**READ_OPTIONS)
        .option("pathGlobFilter", "*")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the cluster's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_finished_output(spark: SparkSession, path: str) -> bool:
    """A folder that a completed write committed (it holds ``_SUCCESS``)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def finished_outputs(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern`` that a completed write committed."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().getParent().toString() for status in found or []]


def reuse_or_rebuild(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    build,
    refresh: bool = False,
) -> DataFrame:
    """Return the finished table at ``path``, or build it with ``build()``, write it and reload it.

    A folder that a stopped run left without ``_SUCCESS`` is rebuilt from scratch by the
    overwriting write, never returned or appended to.
    """
    if refresh or not is_finished_output(spark, path):
        write_csv(build(), path)
    return read_typed_csv(spark, path, schema)
