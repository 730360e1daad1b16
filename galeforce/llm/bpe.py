"""Byte-pair encoding of whole texts into token ids, and decoding back."""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from galeforce.llm.fragments import byte_letters, piece_encoder

# Rows are handed on in groups of about this many bytes, whatever the length of single texts.
GROUP_BYTES = 8_000_000


def groups(batches: Iterator[pa.RecordBatch], column: str, size: int = GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in order, in batches whose ``column`` holds about ``size`` bytes at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        mean = batch.column(column).nbytes / batch.num_rows
        rows = max(1, int(size / max(mean, 1)))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def encode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``ids``, the token ids of the whole text.

    The ids are those of the tokenizers library without added special tokens. A null text is empty
    and has no ids; other columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(vocabulary.value)
        for batch in groups(batches, text_col):
            found = [encoder.encode(text) for text in batch.column(text_col).to_pylist()]
            ends = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.array(np.frombuffer(b"".join(found), dtype="<i4"))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)
            yield pa.RecordBatch.from_arrays([batch.column(id_col), lists], names=[id_col, "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, ids array<int>")


class TokenTexts:
    """Turns ids back into text as the vocabulary's own decoder does, special tokens included."""

    def __init__(self, tokenizer_json: str) -> None:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        decoder = json.loads(tokenizer_json).get("decoder")
        self.tokenizer, self.kind = tokenizer, decoder and decoder["type"]
        names = {i: token for token, i in tokenizer.get_vocab(with_added_tokens=True).items()}
        if self.kind == "ByteLevel":
            letters = byte_letters()
            self.parts = {
                i: bytes(letters[c] for c in t) if all(c in letters for c in t) else t.encode()
                for i, t in names.items()
            }
        else:
            self.parts = names

    def decode(self, ids: np.ndarray) -> str:
        """Text of one document's ids."""
        if self.kind is None:  # no decoder: the tokens themselves, spaced
            return " ".join(map(self.parts.__getitem__, ids.tolist()))
        if self.kind == "ByteLevel":
            return b"".join(map(self.parts.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


def decode(tokens: DataFrame, tokenizer_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """One row per row of ``tokens``: its id, its ``ids`` and ``decoded``, their text.

    Empty or null ids give an empty text; other columns are ignored.
    """
    vocabulary = tokens.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = TokenTexts(vocabulary.value)
        for batch in groups(batches, ids_col):
            found = [texts.decode(x.values.to_numpy()) if x.is_valid else "" for x in batch.column(ids_col)]
            columns = [batch.column(id_col), batch.column(ids_col), pa.array(found, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=[id_col, ids_col, "decoded"])

    kind = tokens.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, `{ids_col}` array<int>, decoded string"
    return tokens.select(id_col, ids_col).mapInArrow(run, schema)
