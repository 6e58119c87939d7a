"""Score what-if requests and recommend actions based on predictions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, lit, posexplode, when

from cargolens.functions.numbers import finite_or_null
from cargolens.operators.evaluation import deduplicate_predictions, predicted_class
from cargolens.operators.features import add_request_features
from cargolens.operators.model import DelayModel

# Discounts (percent) and order sizes (units) above these values are assumed to increase delay risk.
HIGH_DISCOUNT_THRESHOLD = 20
LARGE_QUANTITY_THRESHOLD = 50
SLOWEST_MODE = "Standard Class"


def actions(predicted: Column) -> Column:
    """Return the ordered action codes for a shipment, or null if it has no prediction."""
    delayed_actions = array(
        when(
            finite_or_null("discount_percent") > HIGH_DISCOUNT_THRESHOLD,
            "reduce_discount",
        ),
        when(col("shipping_mode") == SLOWEST_MODE, "faster_shipping"),
        when(col("order_item_quantity") > LARGE_QUANTITY_THRESHOLD, "split_order"),
        lit("expedite_processing"),
        lit("monitor_market"),
    )
    on_time_actions = lit(["keep_settings", "monitor_metrics"])
    return when(predicted == 1, array_compact(delayed_actions)).when(
        predicted == 0, on_time_actions
    )


def recommend_actions(log_df: DataFrame) -> DataFrame:
    """Return one row per action for each logged prediction with a score in [0, 1]."""
    predictions_df = deduplicate_predictions(log_df.filter(col("score").between(0, 1)))
    exploded_actions = posexplode(actions(predicted_class(col("score")))).alias(
        "position", "action"
    )
    return predictions_df.select("prediction_id", exploded_actions).withColumn(
        "position", col("position") + 1
    )


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate by `request_id`. Rows with the same id are assumed to be identical."""
    return requests_df.dropDuplicates(["request_id"])


def process_requests(requests_df: DataFrame, model: DelayModel) -> DataFrame:
    """Deduplicate, validate and score requests, then recommend actions. Supports streaming."""
    return model.score(add_request_features(deduplicate_requests(requests_df))).select(
        "request_id",
        "valid",
        "problem",
        "p_delayed",
        "p_on_time",
        "predicted",
        "confidence",
        actions(col("predicted")).alias("actions"),
    )
