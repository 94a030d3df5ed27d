"""Deterministic pseudo-random values.

Each value is a hash of a seed, a purpose-specific salt and the row's key. Unlike `rand(seed)`, it
does not depend on partitioning, so task retries and reruns produce the same values.
"""

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring

DEFAULT_SEED = 42

_HEX_DIGITS = 8
_HASH_SPACE_SIZE = 16**_HEX_DIGITS


def keyed_hash(key: Column, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniformly distributed integer: the first 32 bits of the MD5 of `seed:salt:key`."""
    digest = md5(concat(lit(f"{seed}:{salt}:"), key))
    return conv(substring(digest, 1, _HEX_DIGITS), 16, 10).cast("long")


def keyed_hash_scalar(key: str, salt: str, seed: int = DEFAULT_SEED) -> int:
    """Compute `keyed_hash` for a single Python value, for scorers that run outside the JVM."""
    digest = hashlib.md5(f"{seed}:{salt}:{key}".encode(), usedforsecurity=False)
    return int(digest.hexdigest()[:_HEX_DIGITS], 16)


def deterministic_randint(
    key: Column, salt: str, low: int, high: int, seed: int = DEFAULT_SEED
) -> Column:
    """Return a pseudo-random integer from `low` to `high`, both inclusive."""
    return low + keyed_hash(key, salt, seed) % (high - low + 1)


def unit_draw(key: Column, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniformly distributed double in `[0, 1)`."""
    return keyed_hash(key, salt, seed) / _HASH_SPACE_SIZE


def uniform_draw(
    key: Column, salt: str, low: float, high: float, seed: int = DEFAULT_SEED
) -> Column:
    """Return a uniformly distributed double between `low` and `high`."""
    return low + (high - low) * unit_draw(key, salt, seed)


def deterministic_bool(key: Column, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return true for about half of all keys."""
    return keyed_hash(key, salt, seed) % 2 == 0
