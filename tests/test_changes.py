"""Tests for diffing two loads of the star schema."""

from cargolens.operators import cleaning, weather
from cargolens.operators.changes import LoadSnapshot, diff_star_schemas
from cargolens.operators.star import FACT_TABLE, StarSchema
from cargolens.plans import warehouse
from cargolens.sources.scratch import materialize
from tests.builders import WIDE_ROW_BYTES, collect_by_key, make_wide_shipments
from tests.shuffles import measure_shuffle_bytes


def test_diff_does_not_shuffle_values_of_unmatched_facts(spark, workspace):
    raw = make_wide_shipments(spark, range(2000), customer_id="double(NULL)")
    cleaned = cleaning.clean_shipments(raw, cleaning.ProfitBounds(0.0, 20.0))
    enriched = materialize(weather.add_null_weather(cleaned))
    old = LoadSnapshot(warehouse.load(workspace, enriched), enriched)
    updated_facts = old.star.fact.filter("row_id < 3").replace(100.0, 90.0, "sales")
    new = LoadSnapshot(
        StarSchema({**old.star.tables, FACT_TABLE: updated_facts}),
        enriched.filter("row_id < 3"),
    )

    def collect_changes():
        changes.update(
            collect_by_key(
                diff_star_schemas(old, new), "old_key", "change", "changed_columns"
            )
        )

    changes = {}
    assert measure_shuffle_bytes(spark, collect_changes) < 0.3 * 2000 * WIDE_ROW_BYTES
    assert changes == {
        i: ("changed", ["sales"]) if i < 3 else ("removed", []) for i in range(2000)
    }
