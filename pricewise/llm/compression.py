"""Quality rules: word statistics and compression bands.

Natural text shrinks by a factor that depends mostly on its length. Text that
shrinks far more repeats itself; text that hardly shrinks is random or encoded.
The ratio (bytes before / bytes after zstandard) is taken for the whole text
and for each chunk of a fixed size, so a long text cannot hide a bad part's
share behind good ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewise.llm.words import texts

_SYMBOLS = b"#*$%&|<>"
_NOT_SYMBOLS = bytes(b for b in range(256) if b not in _SYMBOLS)
_CONTINUATION = bytes(range(0x80, 0xC0))
_SPACE = b" \t\n\v\f\r"


@dataclass(frozen=True)
class Bands:
    """Accepted compression ratios.

    `limits` rows are (bytes from, lowest ratio, highest ratio), by ascending
    size; a piece of text is held to the last row that it reaches, and is not
    judged below the first. A text longer than `chunk_bytes` also fails when
    more than `bad_share` of its chunks, the shorter last one included, lie
    outside their limits. Clean prose has no such chunk, so one is enough.
    """

    limits: tuple[tuple[int, float, float], ...] = (
        (200, 1.05, 3.0), (1_000, 1.35, 4.0), (4_000, 1.5, 5.0), (16_000, 1.6, 6.0), (64_000, 1.6, 8.0))
    chunk_bytes: int = 4_096
    bad_share: float = 0.0
    level: int = 3
    min_words: int = 10
    max_repeat_percent: int = 20


def repeated_words(words: list[bytes], width: int = 5) -> int:
    """Number of words covered by windows of `width` words that occur at least twice."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    number = {w: i for i, w in enumerate(set(words))}
    codes = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    distinct, window = len(number), codes[:n]
    for k in range(1, width):
        if distinct * len(number) >= 2**62:
            kinds, window = np.unique(window, return_inverse=True)
            distinct = len(kinds)
        window = window * len(number) + codes[k:k + n]
        distinct *= len(number)
    _, which, count = np.unique(window, return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(count[which] > 1)
    edges[starts] += 1
    edges[starts + width] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(_SPACE)]
    return len(lines) - len(set(lines))


def within(size: int, packed: int, bands: Bands) -> bool:
    """Whether a piece of `size` bytes that packs to `packed` bytes lies in its band."""
    held = [row for row in bands.limits if size >= row[0]]
    return not held or held[-1][1] <= size / packed <= held[-1][2]


def quality(text: Column, bands: Bands = Bands()) -> Column:
    """A struct of word statistics, compression ratio and verdict for a text column.

    n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words describe the
    text; base_failed says that it has too few words or repeats too many;
    ratio is the compression ratio of the whole text (null when empty),
    bad_chunks the number of chunks outside their limits, and kept the
    verdict. A null text counts as empty and fails for lack of words.
    """

    @F.arrow_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                 "base_failed boolean, ratio double, bad_chunks long, kept boolean")
    def measure(column: pa.Array) -> pa.Array:
        packer = zstandard.ZstdCompressor(level=bands.level)
        rows = []
        for text in texts(column):
            words = text.split()
            repeats = repeated_words(words)
            failed = len(words) < bands.min_words or 100 * repeats > bands.max_repeat_percent * len(words)
            packed = len(packer.compress(text))
            step = bands.chunk_bytes
            chunks = [text[i:i + step] for i in range(0, len(text), step)] if len(text) > step else []
            bad = sum(not within(len(c), len(packer.compress(c)), bands) for c in chunks)
            rows.append({
                "n_words": len(words),
                "word_chars": len(text.translate(None, _CONTINUATION + _SPACE)),
                "n_symbols": len(text.translate(None, _NOT_SYMBOLS)),
                "n_dup_lines": repeated_lines(text), "n_repeat_words": repeats, "base_failed": failed,
                "ratio": len(text) / packed if text else None, "bad_chunks": bad,
                "kept": not failed and within(len(text), packed, bands) and bad <= bands.bad_share * len(chunks)})
        return pa.array(rows, pa.struct([
            ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
            ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()),
            ("ratio", pa.float64()), ("bad_chunks", pa.int64()), ("kept", pa.bool_())]))

    return measure(text)
