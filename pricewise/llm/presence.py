"""A filter of fixed size that tells which hashes a table may hold.

It lets a scan of a large table drop, inside the task that reads a text, the
hashes that a join with a smaller table could not match. A filter of a growing
table lets more and more pass, but never loses a match.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS = 24


class Presence:
    """At most 2 MB, however many hashes it was made from."""

    def __init__(self, hashes: DataFrame, column: str):
        """Reads at most 2**18 rows of 64 bits to the driver, joined from all hashes."""
        places = F.explode(F.array(*[F.shiftrightunsigned(column, 64 - _BITS * n) for n in (1, 2)]).cast("array<long>"))
        words = (hashes.select(places.alias("place")).select((F.col("place") % (1 << _BITS)).alias("place"))
                 .groupBy(F.shiftright("place", 6).alias("word"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits"))).toArrow()
        self.words = np.zeros(1 << _BITS - 6, np.uint64)
        self.words[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each of the unsigned 64-bit hashes may be in the table."""
        found = np.ones(len(hashes), bool)
        for n in (1, 2):
            place = hashes >> np.uint64(64 - _BITS * n) & np.uint64((1 << _BITS) - 1)
            found &= (self.words[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
        return found
