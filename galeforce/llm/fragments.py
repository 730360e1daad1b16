"""Encoding long texts piece by piece, cut only where no token can reach across.

A byte pair that occurs inside no vocabulary token can never be merged, so a text may be cut between
the two bytes and the pieces encoded on their own: joined, their ids are those of the whole text.
The cuts used here are those before white space. Pieces repeat heavily across a corpus, so each is
encoded once and then looked up.
"""

from __future__ import annotations

import json
import re
from array import array

import numpy as np
from tokenizers import Tokenizer

from galeforce.llm.learned import learned

WHITE_SPACE = " \t\n\r"
UNCOMMON_SPACE = "\u0085\u00a0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))
# Pieces that one table keeps, and the longest piece worth keeping: with about 200 bytes a piece, 80 MB a table.
CACHED_PIECES = 400_000
CACHED_LENGTH = 64


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable bytes stand for
    themselves, the others for the letters from code point 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def inner_pairs(tokenizer: Tokenizer) -> np.ndarray:
    """256 x 256 flags: which byte pairs occur inside a vocabulary token."""
    letters = byte_letters()
    ending = json.loads(tokenizer.to_str())["model"].get("end_of_word_suffix") or ""
    pairs = np.zeros((256, 256), dtype=bool)
    for token in tokenizer.get_vocab(with_added_tokens=False):
        token = token.removesuffix(ending) if ending else token
        known = [letters[c] for c in token if c in letters]
        pairs[known[:-1], known[1:]] = True
    return pairs


def cuts(tokenizer: Tokenizer) -> tuple[str, str]:
    """The white space before which a text may be cut, and the characters after which it may not.

    A vocabulary can hold a few tokens such as one of no-break and plain spaces by turns.
    """
    pairs = inner_pairs(tokenizer)
    spaces = [ord(c) for c in WHITE_SPACE]
    others = np.setdiff1d(np.arange(256), spaces)
    # A byte beyond ASCII ends many characters; only white space among them stands next to a space.
    last = {byte: {c for c in UNCOMMON_SPACE if c.encode()[-1] == byte} for byte in others.tolist()}
    joined = {s: [b for b in others.tolist() if pairs[b, s]] for s in spaces}
    certain = [s for s in spaces if all(last[b] for b in joined[s])]
    return "".join(map(chr, certain)), "".join(sorted({c for s in certain for b in joined[s] for c in last[b]}))


class Learned(dict):
    """Ids by piece of text, as 32-bit integers; ``before`` is what the keys leave out in front.

    Once half of what may be kept has come in, it becomes ``older``, and what it replaces is forgotten unless used again.
    """

    def __init__(self, tokenizer: Tokenizer, before: str = "") -> None:
        super().__init__()
        self.tokenizer, self.before = tokenizer, before
        self.older: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        ids = self.older.get(key)
        if ids is None:
            piece = key if key.startswith("\n") else self.before + key
            ids = array("i", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        if len(key) <= CACHED_LENGTH:
            if len(self) >= CACHED_PIECES // 2:
                self.older = dict(self)
                self.clear()
            self[key] = ids
        return ids


class PieceEncoder:
    """Encodes whole texts by their pieces."""

    def __init__(self, tokenizer_json: str) -> None:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.words, self.any = Learned(tokenizer, " "), Learned(tokenizer)
        spaces, self.sticky = cuts(tokenizer)
        self.plain = {" ", "\n"} <= set(spaces)
        self.runs = ("  ", "\n ", "\t", "\r", *self.sticky)
        spaces = re.escape(spaces)
        self.split = re.compile(f"[{spaces}]*[^{spaces}]+|[{spaces}]+" if spaces else r"[\s\S]+").findall

    def pieces(self, text: str) -> list[str]:
        """The text cut before white space, except after a character that may be joined to it."""
        found = self.split(text)
        if not any(c in text for c in self.sticky):
            return found
        glued = [found[0]]
        for piece in found[1:]:
            if glued[-1][-1] in self.sticky:
                glued[-1] += piece
            else:
                glued.append(piece)
        return glued

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text; a missing text counts as empty."""
        if not text:
            return b""
        # Most texts have single spaces and line ends only; splitting those is several times faster.
        spaced = text.replace("\n", " \n")
        if not self.plain or spaced[0] == " " or spaced[-1] == " " or any(x in spaced for x in self.runs):
            return b"".join(map(self.any.__getitem__, self.pieces(text)))
        first, *words = spaced.split(" ")
        return self.any[first] + b"".join(map(self.words.__getitem__, words))


def piece_encoder(tokenizer_json: str) -> PieceEncoder:
    """One encoder per worker process, so what it learned serves later tasks with the same vocabulary."""
    return learned(tokenizer_json, lambda: PieceEncoder(tokenizer_json))
