"""Repeatable pseudo-random numbers that do not depend on partitioning.

The number of a row is the first eight hex digits of the MD5 digest of a text
made of a seed and the row's key, joined by ``|``, read as an unsigned
integer. The text ``42|7|3`` gives 843983919.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, *keys: Column) -> Column:
    text = F.concat_ws("|", F.lit(str(seed)), *[k.cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
