"""Load the star schema incrementally as raw rows arrive, instead of reloading it daily."""

import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import year

from cargolens.errors import ConflictError
from cargolens.operators import cleaning
from cargolens.operators.dimensions import (
    DIMENSIONS,
    TIME,
    Dimension,
    build_observed_date_rows,
)
from cargolens.operators.lookups import can_broadcast, join_on, without_keys
from cargolens.operators.star import FACT_TABLE, FACT_DATE, build_fact
from cargolens.plans.warehouse import (
    publish_empty_star,
    publish_star,
    add_load_timestamp,
)
from cargolens.plans.workspace import Workspace
from cargolens.schemas import ORDER_LINE_KEY
from cargolens.session import run_concurrently
from cargolens.sources.datasets import Draft
from cargolens.sources.keyed_tables import KeyedTable
from cargolens.sources.scratch import materialize
from cargolens.sources.weather_service import WeatherService
from cargolens.streaming.jobs import StreamJob, build_foreach_batch_job
from cargolens.streaming.staging import enrich_batch


def load_star(
    workspace: Workspace,
    raw: DataFrame,
    fences: cleaning.ProfitBounds,
    service: WeatherService,
) -> StreamJob:
    """Publish all eight tables after each micro-batch. The job's result is the fact table.

    Each batch is first committed to the star schema along with its batch id, then upserted into
    the order lines table, which is idempotent. It is therefore applied exactly once, whenever a
    restart occurs. The job must be the warehouse's only writer, and raises `ConflictError` if
    another job has loaded it.
    """
    state = workspace.dataset("streams/warehouse")
    order_lines = KeyedTable(state, ORDER_LINE_KEY, precedence=["row_id"])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        draft = workspace.warehouse.revise()
        if "stream_batch" not in draft.notes:
            if (
                state.latest()
                or draft.has(FACT_TABLE)
                and not draft.read(FACT_TABLE).isEmpty()
            ):
                raise ConflictError(f"{draft.dataset.path} was written by another job")
            draft = workspace.warehouse.rebuild()
        incoming_df = materialize(enrich_batch(workspace, batch, fences, service))
        if draft.notes.get("stream_batch") != batch_id:
            draft.notes["stream_batch"] = batch_id
            publish_star(workspace, draft, _apply(draft, order_lines, incoming_df))
        order_lines.upsert(incoming_df)

    def read_fact() -> DataFrame:
        if not workspace.warehouse.latest():
            publish_empty_star(workspace)
        return workspace.warehouse.read(FACT_TABLE)

    return build_foreach_batch_job(raw, process_batch, state.path, read_fact)


def _get_inserts_and_deletes(
    order_lines: KeyedTable, incoming_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows to insert, and the ids and dates of the superseded rows to delete.

    Row ids alone determine the first row of an order line, which avoids sorting full rows.
    """
    valid_df = cleaning.survivors(incoming_df)
    if not order_lines.dataset.latest():
        return valid_df, valid_df.limit(0)
    existing_df = order_lines.matching(incoming_df).select(
        *ORDER_LINE_KEY, "row_id", "reason", FACT_DATE
    )
    incoming_ids_df = incoming_df.selectExpr(*ORDER_LINE_KEY, "row_id AS new_row_id")
    matched_df = materialize(
        join_on(existing_df, incoming_ids_df, ORDER_LINE_KEY, "inner").drop(
            *ORDER_LINE_KEY
        )
    )
    duplicate_ids_df = matched_df.filter("new_row_id >= row_id").selectExpr(
        "new_row_id AS row_id"
    )
    inserts_df = valid_df.join(duplicate_ids_df, "row_id", "anti")
    deletes_df = cleaning.survivors(matched_df.filter("new_row_id < row_id"))
    return (
        inserts_df if can_broadcast(duplicate_ids_df) else materialize(inserts_df)
    ), deletes_df


def _apply(
    draft: Draft, order_lines: KeyedTable, incoming_df: DataFrame
) -> dict[str, DataFrame]:
    """Write the updated star schema tables to the draft.

    Stored rows are read in full only if a late-arriving row supersedes one of them.
    """
    inserts_df, deletes_df = _get_inserts_and_deletes(order_lines, incoming_df)
    ship_months_df = deletes_df.select(
        year(FACT_DATE) * 100 + F.month(FACT_DATE)
    ).distinct()
    affected_months = [month for (month,) in ship_months_df.collect()]

    dimension_source_df, loaded_at = inserts_df, datetime.datetime.now(datetime.UTC)
    if affected_months:
        dimension_source_df = cleaning.survivors(order_lines.read()).join(
            deletes_df, "row_id", "anti"
        )
        dimension_source_df = dimension_source_df.unionByName(inserts_df)

    def merge_dimension(dimension: Dimension) -> DataFrame:
        existing_df = draft.read(dimension.name) if draft.has(dimension.name) else None
        members_df = add_load_timestamp(
            dimension.members(dimension_source_df), loaded_at
        )
        return draft.write(
            dimension.name,
            dimension.merge(existing_df, members_df, is_complete=bool(affected_months)),
        )

    def append_new_dates() -> DataFrame:
        dates_df = build_observed_date_rows(inserts_df)
        dates_df = (
            without_keys(dates_df, draft.read(TIME), ["date_key"])
            if draft.has(TIME)
            else dates_df
        )
        return draft.append(TIME, add_load_timestamp(dates_df, loaded_at))

    writers = {d.name: partial(merge_dimension, d) for d in DIMENSIONS} | {
        TIME: append_new_dates
    }
    dimensions = dict(
        zip(writers, run_concurrently(draft.dataset.spark, writers.values()))
    )
    facts_df = build_fact(inserts_df, dimensions)
    if affected_months:
        affected_facts_df = draft.read(
            FACT_TABLE, f"ship_month IN ({', '.join(map(str, affected_months))})"
        )
        facts_df = facts_df.unionByName(
            affected_facts_df.join(deletes_df, "row_id", "anti")
        )
    return {
        FACT_TABLE: draft.append(FACT_TABLE, facts_df, replacing=affected_months),
        **dimensions,
    }
