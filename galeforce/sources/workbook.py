"""Reading named sheets of spreadsheet workbooks (``.xlsx``) as tables.

Spark has no spreadsheet source, so workbooks are listed and loaded with the ``binaryFile`` source
and each one is decoded inside ``mapInPandas``: an ``.xlsx`` file is a zip archive of XML parts,
and only the workbook index, its relationships, the shared strings and the wanted sheets are read.
Decoding yields one row per non-empty cell (file, sheet, row, column, text, boolean); binding the
header row to the data rows is then ordinary Spark work. Parallelism is one task per batch of
workbooks, and no workbook passes through the Spark driver.

Cell rules: shared and inline strings give their text; a boolean cell gives ``TRUE``/``FALSE`` as
text and the boolean itself; a numeric cell gives its shortest text, and a whole number never
carries a decimal point (``84208``, not ``84208.0``); a formula gives its cached value; an empty or
missing cell gives nothing.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The functions this module runs inside Python tasks are shipped by value, so executors need only
# pyspark, pandas and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

CELL_SCHEMA = "path string, sheet string, row long, col long, text string, flag boolean"

_REF = re.compile(r"^([A-Z]+)([0-9]+)\Z")


def _q(tag: str, ns: str = MAIN_NS) -> str:
    return f"{{{ns}}}{tag}"


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n


def _number_text(v: str) -> str:
    try:
        x = float(v)
    except ValueError:
        return v
    if x.is_integer() and abs(x) < 1e16:
        return str(int(x))
    return repr(x)


def _rich_text(el: ElementTree.Element) -> str:
    """Text of a string item: a plain ``t`` or the concatenated runs of rich text."""
    return "".join(t.text or "" for t in el.iter(_q("t")))


def _sheet_parts(zf: zipfile.ZipFile) -> dict[str, str]:
    """Sheet name -> part path inside the archive."""
    book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(_q("Relationship", PKG_REL_NS))}
    parts = {}
    for sheet in book.iter(_q("sheet")):
        target = targets.get(sheet.get(_q("id", REL_NS)), "")
        parts[sheet.get("name")] = target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target)
    return parts


def decode_cells(path: str, content: bytes, sheets: list[str] | None = None) -> list[tuple]:
    """Every non-empty cell of the wanted sheets of one workbook."""
    out: list[tuple] = []
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            sst = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_rich_text(si) for si in sst.iter(_q("si"))]
        for name, part in _sheet_parts(zf).items():
            if sheets is not None and name not in sheets:
                continue
            root = ElementTree.fromstring(zf.read(part))
            for r_index, row in enumerate(root.iter(_q("row")), start=1):
                row_no = int(row.get("r") or r_index)
                next_col = 1
                for cell in row.iter(_q("c")):
                    m = _REF.match(cell.get("r") or "")
                    col = _column_index(m.group(1)) if m else next_col
                    next_col = col + 1
                    kind = cell.get("t", "n")
                    v = cell.find(_q("v"))
                    text, flag = None, None
                    if kind == "inlineStr":
                        is_el = cell.find(_q("is"))
                        text = _rich_text(is_el) if is_el is not None else None
                    elif v is None or v.text is None:
                        continue
                    elif kind == "s":
                        text = shared[int(v.text)]
                    elif kind == "b":
                        flag = v.text.strip() == "1"
                        text = "TRUE" if flag else "FALSE"
                    elif kind in ("str", "e"):
                        text = v.text
                    else:
                        text = _number_text(v.text)
                    out.append((path, name, row_no, col, text, flag))
    return out


def read_sheet_cells(spark: SparkSession, folder: str, sheets: list[str] | None = None, glob: str = "*.xlsx") -> DataFrame:
    """One row per non-empty cell of the wanted sheets of every workbook in ``folder``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("path", "content")
    wanted = list(sheets) if sheets is not None else None

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cols = ["path", "sheet", "row", "col", "text", "flag"]
        for batch in batches:
            rows = [cell for p, c in zip(batch["path"], batch["content"]) for cell in decode_cells(p, c, wanted)]
            frame = pd.DataFrame(rows, columns=cols)
            frame["flag"] = frame["flag"].astype("object")
            yield frame

    return files.mapInPandas(decode, CELL_SCHEMA)


def sheet_table(cells: DataFrame, sheet: str, columns: dict[str, str], header_row: int = 1) -> DataFrame:
    """Bind the header row of ``sheet`` to its data rows.

    ``columns`` maps a header text (matched after trimming, in any case) to an output column name.
    Each output column is a struct of ``text`` and ``flag``; a data row with no cell for a header
    gets nulls. Rows without any cell are not produced.
    """
    on_sheet = cells.where(F.col("sheet") == sheet)
    header = on_sheet.where(F.col("row") == header_row).select(
        "path", "col", F.upper(F.trim(F.col("text"))).alias("header")
    )
    wanted = {k.strip().upper(): v for k, v in columns.items()}
    header = header.where(F.col("header").isin(list(wanted)))
    data = on_sheet.where(F.col("row") > header_row).join(header, ["path", "col"])
    per_row = data.groupBy("path", "row").agg(
        F.map_from_entries(F.collect_list(F.struct("header", F.struct("text", "flag")))).alias("cells")
    )
    return per_row.select(
        "path", "row", *[F.try_element_at(F.col("cells"), F.lit(h)).alias(name) for h, name in wanted.items()]
    )
