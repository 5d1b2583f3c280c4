"""Deterministic hash-based sampling by key, independent of row order and partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX_DIGITS = 8


def hash_fraction(key_col: str, salt: str) -> Column:
    """Map a key to a number in [0, 1) using the first 32 bits of ``md5(salt + ":" + key)``.

    MD5 is used so that services outside Spark can reproduce the value. Different salts give
    independent values.
    """
    digest = F.md5(F.concat_ws(":", F.lit(salt), F.col(key_col).cast("string")))
    return (
        F.conv(F.substring(digest, 1, _HEX_DIGITS), 16, 10).cast("long")
        / 16**_HEX_DIGITS
    )
