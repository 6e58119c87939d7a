"""Tests for the cost of parsing weather responses, using synthetic response bodies."""

from cargolens import schemas
from cargolens.operators import weather
from cargolens.sources.scratch import materialize
from tests.builders import collect_by_key, make_dataframe, make_response
from tests.comparison import physical_plan


def test_each_json_nesting_level_is_parsed_once(spark):
    responses = [
        make_response(1),
        make_response(
            2, body='{"main": [{"temp": 1}], "weather": [{"main": "Fog"}, 7]}'
        ),
        make_response(
            3,
            body='{"main": {"temp": "5", "humidity": 1, "humidity": 2}, "weather": {}}',
        ),
        make_response(4, body='{"main": {"temp": 5}'),
    ]
    parsed_df = weather.parse_responses(
        materialize(make_dataframe(spark, schemas.WEATHER_RESPONSES, responses))
    )
    assert physical_plan(parsed_df).count("from_json") == 5
    assert collect_by_key(parsed_df, "response_id", "ok", *schemas.WEATHER_COLUMNS) == {
        1: (True, 20.0, 50.0, "Rain"),
        2: (True, None, None, "Fog"),
        3: (True, None, 2.0, None),
        4: (False, None, None, None),
    }
