"""Tests that pseudonyms match the reference implementation and are computed in batches."""

import hashlib

from cargolens.operators.masking import mask_sensitive_columns
from tests.builders import collect_by_key
from tests.comparison import physical_plan

# Dummy secret used only in this test.
SECRET = "not a real masking sécret"


def reference_pseudonym(identifier):
    high, low = divmod(identifier, 2**52)
    left, right = divmod(low, 2**26)
    for feistel_round in range(1, 7):
        digest = hashlib.sha256(
            f"{SECRET}:{feistel_round * 2**26 + right}".encode()
        ).hexdigest()
        left, right = right, (left + int(digest[:7], 16)) % 2**26
    return high * 2**52 + left * 2**26 + right


def test_all_id_columns_are_pseudonymized_in_one_vectorized_step(spark):
    df = spark.range(-50, 50).selectExpr(
        "id",
        "double(id * 1234567) AS order_id",
        "string(nullif(pmod(id, 3), 0)) AS customer_id",
    )
    masked = mask_sensitive_columns(df, SECRET)
    assert physical_plan(masked).count("ArrowEvalPython") == 1
    assert collect_by_key(masked, "id", "order_id", "customer_id") == {
        i: (
            reference_pseudonym(i * 1234567),
            str(reference_pseudonym(i % 3)) if i % 3 else None,
        )
        for i in range(-50, 50)
    }
