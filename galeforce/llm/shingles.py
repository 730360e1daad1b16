"""Word shingles of texts as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

from galeforce.llm.learned import learned

KNOWN_WORDS = 1_000_000


class WordHashes(dict):
    """64-bit hash by word (bytes); bounded, one per worker process."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit moves every output bit."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def word_hashes(text: str, signs: bytes | None = None) -> np.ndarray:
    """One hash per word, in order: ASCII letters lowered, words parted by ASCII white space.

    ``signs`` maps each byte to another first, e.g. punctuation to spaces.
    """
    words = text.encode("utf-8", "surrogatepass").translate(signs).lower().split()
    return np.fromiter(map(learned(WordHashes, WordHashes).__getitem__, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` words, in order; fewer words count as one shingle, none as none."""
    size = min(size, len(words))
    if not size:
        return np.empty(0, np.uint64)
    found = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        found = mix(found + words[i : len(words) - size + 1 + i])
    return found


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct shingles of a text, sorted."""
    return np.unique(shingle_hashes(word_hashes(text), size)) if text else np.empty(0, np.uint64)
