"""Words of a text as 64-bit hashes, the form in which the numpy code of the text operators reads them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

TEXT_ROWS = 256  # texts held as Python objects at a time
KEPT_WORDS = 1 << 18
LEARNED_WORDS = 1 << 19  # for what takes longer to work out than a hash: about 100 MB in a Python worker
MIX = np.uint64(0x9E3779B97F4A7C15)
LETTERS = bytes(c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


class WordHashes(dict):
    """Word (bytes) to its XXH64. Remembers the words seen so far, at most ``KEPT_WORDS`` of them."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word, one to one."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    values = (values ^ (values >> np.uint64(29))) * MIX
    return values ^ (values >> np.uint64(32))


def texts_of(column: pa.Array) -> Iterator[bytes]:
    """UTF-8 of each text; a null counts as empty."""
    for start in range(0, len(column), TEXT_ROWS):
        yield from column.slice(start, TEXT_ROWS).cast(pa.binary()).fill_null(b"").to_pylist()


def spelled(text: bytes) -> list[bytes]:
    """The lower-cased words of a text, cut at every ASCII character that is no letter."""
    return text.decode("utf-8", "replace").lower().encode().translate(LETTERS).split()
