"""Seeded, layout-independent pseudo-randomness from row ids.

A row's draw depends only on the seed, a salt and its id, so results do not
change with partitioning, retries or executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hex(seed: int, ident: Column, salt: str = "") -> Column:
    """Lowercase hex MD5 of '<seed>:' (or '<seed>:<salt>:' with a salt) followed
    by the id in decimal."""
    prefix = f"{seed}:{salt}:" if salt else f"{seed}:"
    return F.md5(F.concat(F.lit(prefix), ident.cast("string")))


def seeded_uniform(seed: int, ident: Column, salt: str) -> Column:
    """A uniform draw in [0, 1): the first 8 hex digits of the seeded MD5 over 2^32."""
    digits = F.substring(seeded_hex(seed, ident, salt), 1, 8)
    return F.conv(digits, 16, 10).cast("long") / F.lit(4294967296.0)
