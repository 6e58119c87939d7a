"""Tests for writing the cleaned layer, where rows are wide and duplicates are rare."""

from dataclasses import asdict

from cargolens.operators import cleaning
from cargolens.plans import staging
from tests.builders import WIDE_ROW_BYTES, collect_by_key, make_wide_shipments
from tests.shuffles import measure_shuffle_bytes


def test_full_rows_are_shuffled_only_for_duplicate_order_lines(
    spark, workspace, as_if_large
):
    raw = make_wide_shipments(
        spark,
        range(2000),
        order_id="nullif(id % 1950, 0) + id / 4000",
        profit_per_order="if(id % 7 = 3, double('nan'), id / 25)",
        sales="if(id % 11 = 5, double('inf'), 100D)",
    )
    shuffle_bytes = measure_shuffle_bytes(spark, lambda: staging.clean(workspace, raw))
    assert shuffle_bytes < 0.2 * 2000 * WIDE_ROW_BYTES

    release = workspace.cleaned.current()
    assert release.notes["removed"]["duplicate"] == 50
    assert release.notes["fences"] == asdict(cleaning.compute_profit_bounds(raw))
    expected = collect_by_key(cleaning.clean_shipments(raw), "row_id")
    assert collect_by_key(release.read("cleaned"), "row_id") == expected
