"""Tests for loading, appending to, resetting, restoring, publishing and masking the star schema."""

import datetime
import itertools
import re
import shutil
from dataclasses import replace
from functools import reduce
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from cargolens.errors import ConfigurationError, ConflictError, MissingDataError
from cargolens.functions.sql_text import with_columns
from cargolens.operators import cleaning, quality, weather
from cargolens.operators.dimensions import build_time_dimension
from cargolens.operators.masking import mask_sensitive_columns
from cargolens.operators.reporting import DashboardFilters
from cargolens.operators.star import FACT_TABLE, STAR_TABLES, StarSchema, VirtualStar
from cargolens.plans import dashboard, incremental, masking, staging, warehouse
from cargolens.plans.workspace import Workspace
from cargolens.sources.scratch import materialize
from tests.builders import (
    collect_by_key,
    make_raw_table,
    make_recorded_weather,
    make_response,
    make_shipment,
    make_weather_body,
    write_export,
)
from tests.comparison import assert_same_rows, largest_partition_share, physical_plan

# Dummy value used only in these tests.
SECRET = "not a real masking secret"

HISTORY = [
    make_shipment(
        30,
        market=None,
        customer_id=None,
        payment_type="GOLD",
        order_state=None,
        label=None,
    ),
    make_shipment(10, market="North", customer_city="Alder", customer_zipcode=12345.0),
    make_shipment(
        20, market="", customer_segment="Business", product_card_id=6.0, latitude=3.25
    ),
    make_shipment(
        40, order_region="Coast", product_card_id=7.0, product_name="é" * 40_000
    ),
]


def load_history(workspace: Workspace) -> StarSchema:
    spark = workspace.spark
    cleaned_df = staging.clean(
        workspace, staging.import_raw(workspace, make_raw_table(spark, HISTORY))
    )
    enriched_df = staging.enrich(
        workspace, cleaned_df, make_recorded_weather(spark, [make_response(1)])
    )
    return warehouse.load(
        workspace, enriched_df.toDF(*map(str.upper, enriched_df.columns))
    )


def assert_same_star(actual: StarSchema, expected: StarSchema) -> None:
    for name in STAR_TABLES:
        assert_same_rows(actual.tables[name], expected.tables[name])


@pytest.fixture(scope="module")
def loaded(spark) -> Workspace:
    """Return a preloaded workspace shared by read-only tests."""
    workspace = Workspace.temporary(spark, with_backup=True)
    load_history(workspace)
    return workspace


def test_dimensions_assign_keys_by_first_occurrence_and_preserve_nulls(loaded):
    markets = collect_by_key(
        loaded.dw.read("dim_market"), "market_key", "market", "order_region"
    )
    assert markets == {1: ("North", None), 2: ("", None), 3: (None, None)}
    assert collect_by_key(
        loaded.dw.read(FACT_TABLE), "row_id", "market_key", "payment_key", "date_key"
    ) == {
        10: (1, 1, 20220304),
        20: (2, 1, 20220304),
        30: (3, 2, 20220304),
        40: (1, 1, 20220304),
    }


def test_stored_tables_match_declared_schemas(loaded):
    for name in STAR_TABLES:
        stored_schema = loaded.dw.read(name).schema
        assert (
            stored_schema.simpleString()
            == warehouse.get_table_schema(name).simpleString()
        )
    created_at = (
        loaded.dw.read("dim_time").first().created_at.replace(tzinfo=datetime.UTC)
    )
    assert abs(datetime.datetime.now(datetime.UTC) - created_at) < datetime.timedelta(
        hours=1
    )


def test_virtual_star_matches_stored_star(loaded):
    attributes = ("market", "order_region", "customer_segment", "department_id", "temp")
    stars = warehouse.read_star(loaded.warehouse), VirtualStar(
        loaded.enriched.read("enriched")
    )
    assert_same_rows(
        *[star.facts(*attributes).select("row_id", *attributes) for star in stars]
    )


def test_catalog_view_matches_star_modelling_view(loaded):
    star = warehouse.read_star(loaded.warehouse)
    assert_same_rows(loaded.dw.read(warehouse.MODELLING_VIEW), star.modelling_view())


def test_dimension_join_drops_orphans_and_handles_customer_skew(spark, as_if_large):
    fact_df = spark.range(20_000).selectExpr(
        "id AS row_id", "if(id % 2 = 0, 1, id) AS customer_key"
    )
    customers_df = spark.range(10_000).selectExpr(
        "id customer_key", "string(NULL) customer_segment"
    )
    star = StarSchema({FACT_TABLE: fact_df, "dim_customer": customers_df})
    resolved_df = star.facts("customer_segment", resolved_only=True)
    assert resolved_df.count() == 15_000
    assert largest_partition_share(resolved_df) < 0.2


def test_large_star_prunes_month_partitions_and_handles_customer_skew(
    spark, workspace, as_if_large
):
    template_df = weather.add_null_weather(
        cleaning.clean_shipments(make_raw_table(spark, HISTORY[1:2]))
    )
    skewed_df = with_columns(
        materialize(template_df).withColumn(
            "row_id", explode(expr("sequence(1L, 4000L)"))
        ),
        customer_id="string(if(row_id % 2 = 0, 0, row_id))",
        shipping_date_parsed="date_add(DATE '2022-03-01', int(row_id % 90))",
    )
    warehouse.load(workspace, materialize(skewed_df))
    view_df = workspace.dw.read(warehouse.MODELLING_VIEW)
    assert view_df.count() == 4000 and largest_partition_share(view_df) < 0.2

    day = datetime.date(2022, 4, 1)
    report_df = dashboard.read_reporting_table(
        workspace, DashboardFilters(first_day=day, last_day=day)
    )
    [scan] = re.findall(
        r"FileScan parquet \[.*customer_key.*market_key.*", physical_plan(report_df)
    )
    assert re.search(r"PartitionFilters: \[.*ship_month#\d+ >= 202204.*<= 202204", scan)
    assert physical_plan(report_df).count("ship_month") == scan.count("ship_month")
    assert report_df.count() == 45


def test_publish_is_atomic_when_any_catalog_update_fails(
    spark, workspace, loaded, monkeypatch
):
    def read_markets():
        catalog_df = workspace.dw.read(FACT_TABLE).join(
            workspace.dw.read("dim_market"), "market_key"
        )
        star = warehouse.read_star(workspace.warehouse, ["dim_market"])
        reader_dfs = catalog_df, workspace.dw.read("ml_view"), star.facts("market")
        return reduce(
            DataFrame.union, [df.select("row_id", "market") for df in reader_dfs]
        )

    original_star = warehouse.restore_from_backup(workspace, loaded.backup("warehouse"))
    draft = workspace.warehouse.revise()
    draft.write(FACT_TABLE, with_columns(original_star.fact, row_id="row_id + 1"))
    draft.write(
        "dim_market", with_columns(original_star.tables["dim_market"], market="'East'")
    )

    original_sql = spark.sql
    original_rows = [(row["row_id"], row["market"]) for row in HISTORY]
    for fail_at in range(len(STAR_TABLES) + 1):
        ddl_counter = itertools.count()

        def failing_sql(statement):
            if (
                statement.startswith(("CREATE TABLE", "ALTER"))
                and next(ddl_counter) == fail_at
            ):
                raise OSError("the catalog is away")
            return original_sql(statement)

        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(spark, "sql", failing_sql)
            draft.publish()
        assert_same_rows(read_markets(), original_rows * 3)
        draft = replace(draft, number=draft.number + 1)
    draft.publish()
    assert_same_rows(
        read_markets(), [(row_id + 1, "East") for row_id, _ in original_rows] * 3
    )


def test_time_dimension_defaults_to_current_date_for_empty_input(spark):
    empty_df = cleaning.clean_shipments(make_raw_table(spark, []))
    today = spark.sql("SELECT current_date()").first()[0]
    assert [row.order_date for row in build_time_dimension(empty_df).collect()] == [
        today
    ]


def test_consistency_check_detects_orphans_and_duplicate_keys(loaded):
    tables = dict(warehouse.read_star(loaded.warehouse).tables)
    tables["dim_market"] = tables["dim_market"].filter("market_key > 1")
    tables["dim_payment"] = tables["dim_payment"].union(tables["dim_payment"])
    results_df = quality.check_consistency(
        StarSchema(tables), loaded.enriched.read("enriched")
    )
    results = collect_by_key(
        results_df, "dimension", "repeated_keys", "resolved", "passed", "agreeing"
    )
    assert results["dim_market"] == (0, 2, False, 2)
    assert results["dim_payment"] == (2, 4, False, 4)
    assert results["dim_customer"] == (0, 4, True, 2)


def test_incremental_load_preserves_keys_and_fetches_only_new_weather(
    spark, workspace, tmp_path
):
    original_star = load_history(workspace)
    export_rows = [
        make_shipment(10, market="resent, and so ignored"),
        make_shipment(50, profit_per_order=11.0, market="outside the old fences"),
        make_shipment(
            60, market="South", customer_segment="changed", shipping_date="2022-04-01"
        ),
        make_shipment(70, market=None, latitude=8.0, shipping_date="2022-04-02"),
    ]
    export_dir = write_export(tmp_path / "in", "a.csv", export_rows)
    high_temp_body = make_weather_body(temp=99)
    service = make_recorded_weather(
        spark,
        [
            make_response(1, body=high_temp_body),
            make_response(2, latitude=8.0, body=high_temp_body),
        ],
    )
    updated_star = incremental.load_exports_incrementally(
        workspace, export_dir, service
    )

    for name in STAR_TABLES:
        assert original_star.tables[name].exceptAll(updated_star.tables[name]).isEmpty()
    new_facts_df = updated_star.facts("customer_segment", "temp").filter("row_id > 40")
    assert collect_by_key(
        new_facts_df, "row_id", "market_key", "customer_segment", "temp"
    ) == {
        43: (4, "Household", 20.0),
        44: (3, "Household", 99.0),
    }
    assert updated_star.tables["dim_time"].count() == 4
    assert workspace.dw.read(warehouse.MODELLING_VIEW).count() == 6
    assert_same_star(warehouse.read_star(workspace.backup("warehouse")), updated_star)

    layers = (workspace.raw, workspace.cleaned, workspace.enriched, workspace.warehouse)
    release_numbers = [layer.current().number for layer in layers]
    incremental.load_exports_incrementally(workspace, export_dir, service)
    assert [layer.current().number for layer in layers] == release_numbers


def test_interrupted_incremental_load_resumes_on_next_run(spark, workspace, tmp_path):
    load_history(workspace)
    export_dir = write_export(tmp_path / "in", "a.csv", [make_shipment(50)])
    staging.append_exports(workspace, export_dir)
    assert (
        incremental.load_exports_incrementally(
            workspace, export_dir, make_recorded_weather(spark, [])
        ).fact.count()
        == 5
    )

    staging.ingest(workspace, export_dir)
    with pytest.raises(ConflictError, match="full refresh"):
        incremental.load_exports_incrementally(
            workspace, export_dir, make_recorded_weather(spark, [])
        )


def test_merge_order_lines_is_idempotent(spark, workspace):
    incremental.initialize_order_lines(workspace, make_raw_table(spark, HISTORY))
    export_rows = [
        make_shipment(1, order_id=10.0, sales=1.0),
        make_shipment(2, order_id=10.4, sales=None),
        HISTORY[0],
        make_shipment(3, order_id=None),
    ]
    for _ in range(2):
        merged_df = incremental.merge_order_lines(
            workspace, make_raw_table(spark, export_rows)
        )
        assert collect_by_key(merged_df, "order_id", "sales", "outcome") == {
            "10": (None, "updated"),
            "20": (100.0, "unchanged"),
            "30": (100.0, "unchanged"),
            "40": (100.0, "unchanged"),
            None: (100.0, "inserted"),
        }


def test_backfill_updates_only_unknown_outcomes(spark, workspace):
    staging.clean(workspace, make_raw_table(spark, HISTORY))
    late_rows = [
        HISTORY[0] | {"row_id": 1, "label": 1.0},
        HISTORY[0] | {"row_id": 2, "label": -1.0, "sales": 1.0},
        HISTORY[0] | {"row_id": 3, "label": 2.0},
        HISTORY[1] | {"label": 1.0},
    ]
    known_outcome_files = {
        file
        for file in workspace.cleaned.read("cleaned").inputFiles()
        if "open=0" in file
    }
    assert_same_rows(
        incremental.backfill_outcomes(workspace, make_raw_table(spark, late_rows)),
        [(30, -1.0)],
    )
    assert known_outcome_files and known_outcome_files < set(
        workspace.cleaned.read("cleaned").inputFiles()
    )
    rewritten_part = workspace.cleaned.current().parts("cleaned")[-1]
    assert spark.read.parquet(rewritten_part.location).count() == 1
    assert incremental.backfill_outcomes(
        workspace, make_raw_table(spark, late_rows)
    ).isEmpty()
    cleaned_rows = collect_by_key(
        workspace.staging.read("cleaned"), "row_id", "delivery_status_binary", "sales"
    )
    assert cleaned_rows == {
        10: (0, 100.0),
        20: (0, 100.0),
        30: (-1, 100.0),
        40: (0, 100.0),
    }


def test_reset_truncates_raw_and_star_tables_and_restore_recovers_star(workspace):
    original_star = load_history(workspace)
    warehouse.reset(workspace)
    assert workspace.staging.read("raw").isEmpty()
    assert all(workspace.dw.read(name).isEmpty() for name in (*STAR_TABLES, "ml_view"))
    assert workspace.staging.read("cleaned").count() == 4

    assert_same_star(
        warehouse.restore_from_backup(workspace, workspace.backup("warehouse")),
        original_star,
    )
    assert workspace.dw.read("ml_view").count() == 4


def test_reset_is_idempotent_on_empty_storage(workspace):
    for _ in range(2):
        warehouse.reset(workspace)
        assert workspace.dw.read("dim_time").schema == warehouse.get_table_schema(
            "dim_time"
        )


def test_reset_preserves_rejected_lines(workspace, tmp_path):
    # The unclosed quote is deliberate.
    staging.ingest(
        workspace, write_export(tmp_path / "in", "a.csv", [make_shipment(1), '"broken'])
    )
    warehouse.reset(workspace)
    for rejected_df in (
        workspace.raw.read("rejected_lines"),
        workspace.staging.read("rejected_lines"),
    ):
        assert_same_rows(rejected_df, [("a.csv", '"broken')])


def test_restore_rejects_incomplete_backup(loaded, workspace):
    backup_dir = loaded.backup_root.removeprefix("file:")
    shutil.copytree(
        backup_dir, workspace.backup_root, ignore=shutil.ignore_patterns("dim_product")
    )
    with pytest.raises(MissingDataError, match="dim_product"):
        warehouse.restore_from_backup(workspace, workspace.backup("warehouse"))
    assert not Path(workspace.root).exists()


def test_compare_stars_distinguishes_empty_string_from_null(loaded):
    star = warehouse.read_star(loaded.warehouse)
    nullified_df = star.tables["dim_market"].replace("", None)
    report_df = warehouse.compare_stars(
        star, StarSchema({**star.tables, "dim_market": nullified_df})
    )
    differences = collect_by_key(report_df, "table_name", "differing_rows")
    assert differences == dict.fromkeys(STAR_TABLES, 0) | {"dim_market": 2}


def test_masked_copy_hides_customer_pii_and_keeps_join_keys_consistent(
    spark, loaded, workspace
):
    masking.publish_masked_copy(loaded, workspace, SECRET)
    raw_rows = collect_by_key(workspace.staging.read("raw"), "row_id")
    assert (
        raw_rows[10].customer_id == raw_rows[20].customer_id != 10.0
        and raw_rows[30].customer_id is None
    )
    assert (
        raw_rows[10].customer_city.startswith("place-")
        and raw_rows[20].customer_city is None
    )
    assert (
        raw_rows[10].customer_zipcode,
        raw_rows[20].latitude,
        raw_rows[20].sales,
    ) == (12000.0, 3.0, 100.0)
    assert not workspace.enriched.current().has("weather_answers")

    pseudonym = str(int(raw_rows[10].customer_id))
    customers_df = workspace.dw.read("dim_customer")
    assert collect_by_key(customers_df, "customer_key", "customer_id") == {
        1: pseudonym,
        2: None,
    }
    recleaned_df = cleaning.clean_shipments(workspace.staging.read("raw"))
    assert_same_rows(
        weather.round_coordinates(recleaned_df), workspace.staging.read("cleaned")
    )

    report_df = masking.build_masking_report(workspace).filter("table_name = 'raw'")
    counts = collect_by_key(
        report_df, "column_name", "masked_values", "distinct_values", "smallest_group"
    )
    assert counts["customer_id"] == (3, 1, 3) and counts["latitude"] == (4, 2, 1)


def test_pseudonyms_are_unique_and_query_plans_do_not_leak_secret(spark, capsys):
    boundary_ids_sql = (
        "array(-pow(2, 63), pow(2, 63) - 1024, pow(2, 53), pow(2, 53) + 2, pow(2, 52))"
    )
    ids_df = spark.sql(f"SELECT explode({boundary_ids_sql}) AS id").union(
        spark.range(-5000, 5000)
    )
    masked_df = mask_sensitive_columns(
        ids_df.selectExpr("id AS order_id", "string(bigint(id)) AS customer_id"), SECRET
    )
    pseudonyms = collect_by_key(masked_df, "order_id", "customer_id")
    assert len(pseudonyms) == 10_005
    assert all(
        int(numeric_id) == int(string_id)
        for numeric_id, string_id in pseudonyms.items()
    )
    masked_df.explain(extended=True)
    assert SECRET not in capsys.readouterr().out


def test_masking_depends_on_secret_and_rejects_unsafe_config(spark, loaded):
    raw_df = make_raw_table(spark, [make_shipment(1)])
    assert (
        mask_sensitive_columns(raw_df, SECRET).first().customer_id
        != mask_sensitive_columns(raw_df, SECRET + "!").first().customer_id
    )
    with pytest.raises(ConfigurationError, match="secret"):
        mask_sensitive_columns(raw_df, "short")
    with pytest.raises(ConfigurationError, match="own folder"):
        masking.publish_masked_copy(
            loaded, replace(loaded, catalog_prefix="other_"), SECRET
        )
