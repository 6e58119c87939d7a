"""Deterministic pseudorandom values derived from a seed and a row key.

Unlike `rand`, results are stable across task retries and repartitioning. `salt` keeps values
generated for different purposes independent of each other.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def random_sort_key(row_key: Column, seed: int, salt: str) -> Column:
    """Return a 64-bit hash for sorting rows in pseudorandom order."""
    return xxhash64(lit(f"{salt}:{seed}"), row_key)


def random_uniform(row_key: Column, seed: int, salt: str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return shiftrightunsigned(random_sort_key(row_key, seed, salt), 11) / 2.0**53


def random_choice(row_key: Column, seed: int, salt: str, num_choices: int) -> Column:
    """Return a uniformly distributed integer in [0, `num_choices`)."""
    return pmod(random_sort_key(row_key, seed, salt), lit(num_choices)).cast("int")
