"""Words of a text inside Arrow functions.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, which is what `bytes.split()` cuts at.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

_MAX_REMEMBERED = 300_000


def texts(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


class WordCodes(dict):
    """64-bit codes of words, equal for words that differ in case or outer punctuation only.

    Words without a letter or digit have the code 0. The codes depend on the
    word alone, so tables coded in different tasks can be joined on them.
    """

    def __missing__(self, word: bytes) -> int:
        plain = word.decode("utf-8", "replace").casefold()
        start, end = 0, len(plain)
        while start < end and not plain[start].isalnum():
            start += 1
        while end > start and not plain[end - 1].isalnum():
            end -= 1
        code = xxhash.xxh64_intdigest(plain[start:end].encode()) | 1 if start < end else 0
        self[word] = code
        return code

    def of(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the words that have one, and their places among all words."""
        if len(self) > _MAX_REMEMBERED:
            self.clear()
        words = text.split()
        codes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        places = np.flatnonzero(codes)
        return codes[places], places
