"""Built-in column expressions used across the library.

``unit_hash`` maps a key to a number in [0, 1) that depends only on the key,
a tag and a seed, so a sample or split built from it is the same on every
run, partition layout and engine.  ``dot`` is the dot product of two numeric
arrays, computed in double precision.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def key_column(key: str | Sequence[str]) -> Column:
    """One string column for a key made of one or several columns."""
    if isinstance(key, str):
        return F.col(key).cast("string")
    return F.concat_ws("\u0001", *[F.coalesce(F.col(k).cast("string"), F.lit("\u0000")) for k in key])


def unit_hash(tag: str, key: str | Sequence[str] = "review_id", seed: int = 42) -> Column:
    """First 32 bits of md5(tag:seed:key) read as an unsigned integer, divided by 2^32.

    Rows with equal keys always get equal values, whatever the partitioning.
    Distinct tags give independent values, which keeps a sample and a split
    taken from it independent.
    """
    digest = F.md5(F.concat(F.lit(f"{tag}:{seed}:"), key_column(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product of two equally long numeric arrays, in double precision."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, v: acc + v)
