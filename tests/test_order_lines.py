"""Tests for the persisted table of current order lines."""

from cargolens.plans import incremental
from tests.builders import WIDE_ROW_BYTES, collect_by_key, make_wide_shipments
from tests.shuffles import measure_shuffle_bytes


def test_initial_load_shuffles_full_rows_only_once(spark, workspace, as_if_large):
    overrides = {"order_id": "double(nullif(id % 1990, 0))", "sales": "double(id)"}
    raw_df = make_wide_shipments(spark, range(2000), **overrides)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: incremental.initialize_order_lines(workspace, raw_df)
    )
    assert shuffle_bytes < 1.5 * 2000 * WIDE_ROW_BYTES
    sales_by_order = collect_by_key(
        incremental.get_order_lines_table(workspace).read(), "order_id", "sales"
    )
    assert sales_by_order == {
        str(order_id) if order_id else None: order_id for order_id in range(1990)
    }
