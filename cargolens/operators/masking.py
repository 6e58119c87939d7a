"""Masking of customer data for use outside production.

Identifiers become keyed pseudonyms, consistent across tables, so joins and counts still work. IDs
are permuted rather than hashed, so pseudonyms never collide. Locations are generalized to an area.
Column types are preserved, so all jobs can run on a masked copy. Masking needs no shuffle.
"""

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bitwise_not,
    call_function,
    coalesce,
    col,
    concat,
    greatest,
    length,
    lit,
    pmod,
    sha2,
    substring,
    when,
)

from cargolens.errors import ConfigurationError
from cargolens.functions.numbers import round_half_even, truncate_to_long
from cargolens.schemas import TEXT, build_schema
from cargolens.session import create_small_dataframe

MIN_SECRET_LENGTH = 16

# The masking rule for each sensitive column, applied in every table that contains it.
MASKING_RULES = {
    "customer_id": "id_pseudonym",
    "order_customer_id": "id_pseudonym",
    "order_id": "id_pseudonym",
    "order_item_id": "id_pseudonym",
    "customer_city": "name_pseudonym",
    "order_city": "name_pseudonym",
    "customer_zipcode": "postal_area",
    "latitude": "whole_degrees",
    "longitude": "whole_degrees",
}

_FEISTEL_ROUNDS = 6
_HALF_BLOCK_MODULUS = 2**26


def mask_sensitive_columns(rows: DataFrame, secret: str) -> DataFrame:
    """Mask the sensitive columns present in `rows`, preserving nulls.

    The secret is passed as data, never as a literal, to keep it out of query plans and event logs.
    """
    if len(secret) < MIN_SECRET_LENGTH:
        raise ConfigurationError(
            f"the masking secret needs {MIN_SECRET_LENGTH} or more characters"
        )
    id_columns = [
        name for name in rows.columns if MASKING_RULES.get(name) == "id_pseudonym"
    ]
    if id_columns:
        blocks = array(
            *[coalesce(_decompose_id(name)[1], lit(0)) for name in id_columns]
        )
        rows = rows.withColumn(
            "_permuted", _build_feistel_permutation(f"{secret}:")(blocks)
        )
    masking_functions = {
        "id_pseudonym": lambda name: _pseudonymize_id(
            name, col("_permuted")[id_columns.index(name)]
        ),
        "name_pseudonym": lambda name: concat(
            lit("place-"), _keyed_hash(col(name), 32)
        ),
        "postal_area": lambda name: truncate_to_long(f"{name} / 1000") * 1000.0,
        "whole_degrees": lambda name: round_half_even(name, 0),
    }
    masked_columns = {
        name: masking_functions[MASKING_RULES[name]](name).cast(data_type)
        for name, data_type in rows.dtypes
        if name in MASKING_RULES
    }
    key_subquery = create_small_dataframe(
        rows.sparkSession, [[f"{secret}:"]], build_schema(key=TEXT)
    ).scalar()
    return (
        rows.withColumn("_key", key_subquery)
        .withColumns(masked_columns)
        .drop("_key", "_permuted")
    )


def _decompose_id(name: str) -> tuple[Column, Column, Column]:
    """Return the ID, its 52 lowest bits representable in a double, and the last bit's value."""
    identifier = truncate_to_long(f"double({name})")
    bit_length = length(F.bin(greatest(identifier, bitwise_not(identifier))))
    large_id_scale = F.pow(2, greatest(bit_length - 53, lit(0))).cast("long")
    scale = when(F.abs(col(name).cast("double")) < 2.0**53, 1).otherwise(large_id_scale)
    return (
        identifier,
        pmod(_integer_divide(identifier, scale), lit(_HALF_BLOCK_MODULUS**2)),
        scale,
    )


def _pseudonymize_id(name: str, permuted_bits: Column) -> Column:
    identifier, low_bits, scale = _decompose_id(name)
    return identifier + (permuted_bits - low_bits) * scale


def _build_feistel_permutation(key: str) -> Callable[[Column], Column]:
    """Build a Feistel network UDF over arrays of 52-bit blocks, deduplicating work per batch."""

    def permute(blocks: pa.Array) -> pa.Array:
        keyed_hasher = hashlib.sha256(key.encode())

        def compute_digest(number: int) -> bytes:
            hasher = keyed_hasher.copy()
            hasher.update(b"%d" % number)
            return hasher.digest()

        unique_blocks, inverse_indices = np.unique(
            blocks.values.to_numpy(), return_inverse=True
        )
        left, right = np.divmod(unique_blocks, _HALF_BLOCK_MODULUS)
        for round_number in range(1, _FEISTEL_ROUNDS + 1):
            digests = b"".join(
                map(
                    compute_digest,
                    (round_number * _HALF_BLOCK_MODULUS + right).tolist(),
                )
            )
            first_28_bits = np.frombuffer(digests, ">u4")[::8] >> 4
            left, right = right, (left + first_28_bits) % _HALF_BLOCK_MODULUS
        return pa.ListArray.from_arrays(
            blocks.offsets, (left * _HALF_BLOCK_MODULUS + right)[inverse_indices]
        )

    return arrow_udf(permute, "array<bigint>")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _keyed_hash(text: Column, hex_digits: int) -> Column:
    return substring(sha2(concat("_key", text), 256), 1, hex_digits)
