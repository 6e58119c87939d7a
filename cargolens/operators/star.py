"""The shipment fact table, and materialized and virtual star schemas for querying it."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, lit

from cargolens.functions.dates import date_key
from cargolens.operators.dimensions import (
    DIMENSIONS,
    KEY_COLUMNS,
    TIME,
    TIME_TYPES,
    Dimension,
)
from cargolens.operators.lookups import (
    Lookup,
    join_lookups,
    can_broadcast,
    materialize_unless_small,
    estimate_size_in_bytes,
)
from cargolens.schemas import BIGINT, ENRICHED_TYPES, INT, build_schema
from cargolens.session import run_concurrently, create_small_dataframe
from cargolens.sources.scratch import materialize

FACT_TABLE = "fact_shipments"
FACT_DATE = "shipping_date_parsed"
STAR_TABLES = (FACT_TABLE, *KEY_COLUMNS)

# A dimension key is hot if it appears in more than one in this many fact rows.
HOT_KEY_FREQUENCY_SCALE = 1000

MEASURES = (
    "order_item_quantity",
    "order_item_discount",
    "order_item_discount_rate",
    "order_item_product_price",
    "order_item_profit_ratio",
    "order_profit_per_order",
    "profit_per_order",
    "sales",
    "sales_per_customer",
    "order_status",
    "delivery_time",
    "delivery_status_binary",
    "label",
)

STAR_TYPES = {
    FACT_TABLE: {
        "row_id": BIGINT,
        **{dimension.key: BIGINT for dimension in DIMENSIONS},
        "date_key": INT,
        **{name: ENRICHED_TYPES[name] for name in MEASURES},
    },
    **{dimension.name: dimension.types for dimension in DIMENSIONS},
    TIME: TIME_TYPES,
}

# Dimension attributes exposed by the modelling view, mapped to their column aliases.
VIEW_ATTRIBUTES = {
    "customer_segment": "customer_segment",
    "category_name": "product_category",
    "market": "market",
    "shipping_mode": "shipping_mode",
    "temp": "weather_temp",
    "humidity": "weather_humidity",
}
VIEW_COLUMNS = (
    "row_id",
    "label AS target_otd",
    "order_item_quantity",
    "sales",
    *(f"{attribute} AS {name}" for attribute, name in VIEW_ATTRIBUTES.items()),
)


def select_star_inputs(enriched_df: DataFrame) -> DataFrame:
    """Select only the enriched columns needed to build the star schema."""
    dimension_cols = [name for dimension in DIMENSIONS for name in dimension.columns]
    date_cols = ("order_date_parsed", "shipping_date_parsed")
    return enriched_df.select("row_id", *dimension_cols, *date_cols, *MEASURES)


def build_fact(
    enriched_df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    date_col: str = FACT_DATE,
) -> DataFrame:
    """Build one fact row per enriched row. `date_key` uses the shipping date by default.

    Small dimensions are joined first, so their string columns are pruned before the shuffle.
    """
    lookups = [
        Lookup(dimensions[d.name].select(d.key, *d.natural_key), d.natural_key)
        for d in DIMENSIONS
    ]
    joined_df = join_lookups(
        enriched_df,
        *sorted(lookups, key=lambda lookup: estimate_size_in_bytes(lookup.table)),
    )
    return joined_df.select(
        "row_id", *[d.key for d in DIMENSIONS], _date_key(date_col), *MEASURES
    )


def find_hot_dimension_keys(
    fact_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> dict[str, list[tuple[int, int]]]:
    """Find the hot keys of each dimension that is too large to broadcast.

    Returns (key, frequency per thousand fact rows) pairs for each key column.
    """
    key_cols = [d.key for d in DIMENSIONS if not can_broadcast(dimensions[d.name])]
    hot_keys = {key: [] for key in key_cols}
    if key_cols:
        counts_df = (
            fact_df.unpivot([], key_cols, "column", "key")
            .groupBy("column", "key")
            .count()
        )
        frequency_col = ceil(
            col("count") * HOT_KEY_FREQUENCY_SCALE / max(1, fact_df.count())
        )
        for column, key, _, frequency in (
            counts_df.select("*", frequency_col).filter(frequency_col > 1).collect()
        ):
            hot_keys[column].append((key, frequency))
    return hot_keys


class FactSource(Protocol):
    """A source of fact rows for reports and models."""

    def facts(self, *attributes: str) -> DataFrame:
        """Return all fact rows with the requested dimension attributes appended."""


@dataclass(frozen=True)
class StarSchema:
    """The tables of one warehouse load, keyed by name.

    `dominant` holds any known hot keys, as returned by `find_hot_dimension_keys`.
    """

    tables: Mapping[str, DataFrame]
    dominant: Mapping[str, Sequence[tuple[int, int]]] = field(default_factory=dict)

    @property
    def fact(self) -> DataFrame:
        return self.tables[FACT_TABLE]

    def offers(self, attribute: str) -> bool:
        """Return whether the dimension table containing `attribute` is present."""
        return all(
            dimension.name in self.tables
            for dimension in group_by_dimension([attribute])
        )

    def facts(self, *attributes: str, resolved_only: bool = False) -> DataFrame:
        """Join the requested dimension attributes to the fact table.

        With `resolved_only`, drop rows that have no match in one of the joined dimensions.
        """
        lookups = {}
        for dimension, names in group_by_dimension(attributes).items():
            dimension_df = self.tables[dimension.name].select(dimension.key, *names)
            match_flag = f"_in_{dimension.name}"
            lookups[match_flag] = self._lookup(
                dimension_df.withColumn(match_flag, lit(True)), dimension.key
            )
        joined_df = join_lookups(self.fact, *lookups.values())
        if resolved_only and lookups:
            joined_df = joined_df.filter(
                " AND ".join(f"{match_flag} IS NOT NULL" for match_flag in lookups)
            )
        return joined_df.select(*self.fact.columns, *attributes)

    def modelling_view(self) -> DataFrame:
        """Return the raw label and main attributes of shipments matching every joined dimension."""
        return self.facts(*VIEW_ATTRIBUTES, resolved_only=True).selectExpr(
            *VIEW_COLUMNS
        )

    def _lookup(self, dimension_df: DataFrame, join_key: str) -> Lookup:
        if join_key not in self.dominant:
            return Lookup(dimension_df, [join_key])
        hot_keys = [[value] for value, _ in self.dominant[join_key]]
        hot_keys_df = create_small_dataframe(
            dimension_df.sparkSession, hot_keys, build_schema(**{join_key: BIGINT})
        )
        return Lookup(dimension_df, [join_key], hot_keys_df)


@dataclass(frozen=True)
class VirtualStar:
    """A star schema view over `rows` that does not build the fact and dimension tables.

    Natural keys replace surrogate keys, so no keys are generated, and an attribute that is part of
    a natural key needs no join. Every other dimension in use costs one more scan of `rows`.
    Cleaned rows are sufficient unless weather or coordinates are requested.
    """

    rows: DataFrame

    def stored(
        self, attributes: Sequence[str], measures: Sequence[str]
    ) -> "VirtualStar":
        """Return a materialized copy with only the columns `attributes` and `measures` need."""
        natural_keys = [
            name
            for dimension in group_by_dimension(attributes)
            for name in dimension.natural_key
        ]
        required_cols = dict.fromkeys(
            ["row_id", FACT_DATE, *natural_keys, *attributes, *measures]
        )
        return VirtualStar(materialize(self.rows.select(*required_cols)))

    def facts(self, *attributes: str) -> DataFrame:
        dimensions_to_join = [
            replace(dimension, attributes=requested)
            for dimension, names in group_by_dimension(attributes).items()
            if (
                requested := tuple(
                    name for name in names if name in dimension.attributes
                )
            )
        ]
        lookup_tasks = [
            partial(self._lookup, dimension) for dimension in dimensions_to_join
        ]
        lookups = run_concurrently(self.rows.sparkSession, lookup_tasks)

        available_cols = set(self.rows.columns)
        available_dimensions = [
            d for d in DIMENSIONS if available_cols.issuperset(d.natural_key)
        ]
        measures = [name for name in MEASURES if name in available_cols]
        natural_keys = [
            name for dimension in available_dimensions for name in dimension.natural_key
        ]
        fact_df = self.rows.select(
            "row_id", *natural_keys, _date_key(FACT_DATE), *measures
        )
        key_exprs = [
            f"struct({', '.join(d.natural_key)}) AS {d.key}"
            for d in available_dimensions
        ]
        return join_lookups(fact_df, *lookups).selectExpr(
            "row_id", *key_exprs, "date_key", *measures, *attributes
        )

    def _lookup(self, dimension: Dimension) -> Lookup:
        return Lookup(
            materialize_unless_small(dimension.members(self.rows).drop("row_id")),
            dimension.natural_key,
        )


def group_by_dimension(attributes: Sequence[str]) -> dict[Dimension, list[str]]:
    """Group attribute names by the dimension they belong to."""
    grouped = {
        d: [name for name in attributes if name in d.columns] for d in DIMENSIONS
    }
    return {dimension: names for dimension, names in grouped.items() if names}


def _date_key(date_col: str) -> Column:
    return date_key(date_col).alias("date_key")
