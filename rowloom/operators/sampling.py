"""Hash-based sampling by key, deterministic regardless of partitioning or task retries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1 << 52


def sample_by_key(
    df: DataFrame, key: str, fraction: float, seed: int | str
) -> DataFrame:
    """Sample approximately ``fraction`` of the keys. Different seeds give independent samples."""
    if fraction >= 1:
        return df
    bucket = F.xxhash64(F.lit(seed), key).bitwiseAND(_BUCKETS - 1)
    return df.filter(bucket < int(fraction * _BUCKETS))


def sample_one_row(df: DataFrame, key: str, seed: int | str) -> DataFrame:
    """Return one pseudorandom row, or no rows if the input is empty."""
    return df.orderBy(F.md5(F.concat_ws(":", F.lit(str(seed)), key)), key).limit(1)
