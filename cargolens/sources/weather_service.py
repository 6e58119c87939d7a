"""Weather data sources: a table of recorded responses, or a live service."""

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from urllib.error import HTTPError
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cargolens.functions.numbers import nullify_non_finite
from cargolens.operators import weather
from cargolens.operators.ordering import add_row_numbers, top_n_per_key
from cargolens.schemas import COORDINATES
from cargolens.sources.scratch import materialize, scratch_path

Fetch = Callable[[float, float], tuple[int, str]]


class WeatherService(ABC):
    """Base class for weather lookups on a DataFrame of distinct coordinate pairs."""

    @abstractmethod
    def attempts(self, coordinates: DataFrame, max_attempts: int) -> DataFrame:
        """Return each pair's responses: 1-based `attempt`, `response_id`, `status` and `body`."""

    def look_up(self, coordinates: DataFrame, max_attempts: int = 1) -> DataFrame:
        """Return one result per pair, as defined by `weather.resolve_lookup_attempts`.

        Failed lookups do not raise.
        """
        coordinates_df = materialize(coordinates.select(*COORDINATES))
        return weather.resolve_lookup_attempts(
            coordinates_df, self.attempts(coordinates_df, max_attempts), max_attempts
        )


@dataclass(frozen=True)
class RecordedWeather(WeatherService):
    """Replays a response log, treating a pair's responses as attempts in `response_id` order."""

    responses: DataFrame

    def attempts(self, coordinates: DataFrame, max_attempts: int) -> DataFrame:
        return self._earliest(max_attempts).join(
            coordinates, list(COORDINATES), "left_semi"
        )

    def first_answers(self) -> DataFrame:
        """Return the parsed first response for every coordinate pair in the log."""
        return weather.parse_responses(self._earliest(1))

    def _earliest(self, count: int) -> DataFrame:
        responses_df = self.responses.select(
            *COORDINATES, "response_id", "status", "body"
        )
        valid_df = nullify_non_finite(responses_df).dropna(subset=list(COORDINATES))
        return top_n_per_key(valid_df, COORDINATES, ["response_id"], count, "attempt")


@dataclass(frozen=True)
class LiveWeather(WeatherService):
    """Calls `fetch(latitude, longitude)`, which returns an HTTP status and body, from executors.

    `connections` tasks share the overall rate limit. Pairs are fetched in slices of `slice_size`,
    and each slice's responses are written immediately, so later actions never repeat a call and
    a lost executor repeats only its part of one slice. Failed pairs are retried with exponential
    backoff.
    """

    fetch: Fetch
    lookups_per_second: float = 50.0
    connections: int = 5
    first_pause_seconds: float = 1.0
    slice_size: int = 30_000

    def attempts(self, coordinates: DataFrame, max_attempts: int) -> DataFrame:
        attempt_dfs, pending_df = [], coordinates
        for attempt in range(1, max_attempts + 1):
            responses_df = self._ask(pending_df).withColumn("attempt", lit(attempt))
            attempt_dfs.append(responses_df)
            pending_df = (
                weather.parse_responses(responses_df)
                .where(~col("ok"))
                .select(*COORDINATES)
            )
            if attempt == max_attempts or pending_df.isEmpty():
                break
            time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
        all_attempts_df = reduce(DataFrame.unionByName, attempt_dfs)
        return all_attempts_df.withColumn("response_id", lit(None).cast("bigint"))

    def _ask(self, coordinates: DataFrame) -> DataFrame:
        spark = coordinates.sparkSession
        schema = "latitude double, longitude double, status int, body string"
        fetcher = _make_rate_limited_fetcher(
            self.fetch, self.connections / self.lookups_per_second
        )
        path = scratch_path(spark, "weather")
        numbered_df = add_row_numbers(coordinates, COORDINATES, "turn", start=0)
        for offset in range(0, max(1, numbered_df.count()), self.slice_size):
            slice_df = numbered_df.where(
                col("turn").between(offset, offset + self.slice_size - 1)
            )
            partitioned_df = slice_df.drop("turn").repartition(self.connections)
            responses_df = partitioned_df.mapInPandas(fetcher, schema)
            responses_df.write.mode("append").parquet(path)
        return spark.read.schema(schema).parquet(path)


def http_fetch(url_template: str, timeout_seconds: float = 10.0) -> Fetch:
    """Build a `fetch` function from a URL template with `{latitude}` and `{longitude}` fields."""

    def fetch(latitude: float, longitude: float) -> tuple[int, str]:
        url = url_template.format(latitude=f"{latitude:f}", longitude=f"{longitude:f}")
        try:
            with urlopen(url, timeout=timeout_seconds) as response:
                return response.status, response.read().decode(errors="replace")
        except HTTPError as error:
            return error.code, ""

    return fetch


def _make_rate_limited_fetcher(
    fetch: Fetch, seconds_per_call: float
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Build a `mapInPandas` function that fetches all pairs, at most one per `seconds_per_call`."""

    def throttled_fetch(
        latitude: float, longitude: float
    ) -> tuple[int | None, str | None]:
        next_call_at = time.monotonic() + seconds_per_call
        try:
            return fetch(latitude, longitude)
        except Exception as error:
            # Log only the exception type: the message may include the request URL and its API key.
            logging.getLogger("cargolens").warning(
                "lookup failed: %s", type(error).__name__
            )
            return None, None
        finally:
            time.sleep(max(0.0, next_call_at - time.monotonic()))

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            responses = list(
                map(throttled_fetch, batch["latitude"], batch["longitude"])
            )
            yield batch.assign(
                status=pd.array([status for status, _ in responses], dtype="Int32"),
                body=pd.array([body for _, body in responses], dtype="string"),
            )

    return fetch_partition
