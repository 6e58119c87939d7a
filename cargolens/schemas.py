"""Input table schemas and column groups shared across jobs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The fields of a CSV export, in file order.
SOURCE_TYPES = {
    "payment_type": TEXT,
    "profit_per_order": DOUBLE,
    "sales_per_customer": DOUBLE,
    "category_id": DOUBLE,
    "category_name": TEXT,
    "customer_city": TEXT,
    "customer_country": TEXT,
    "customer_id": DOUBLE,
    "customer_segment": TEXT,
    "customer_state": TEXT,
    "customer_zipcode": DOUBLE,
    "department_id": DOUBLE,
    "department_name": TEXT,
    "latitude": DOUBLE,
    "longitude": DOUBLE,
    "market": TEXT,
    "order_city": TEXT,
    "order_country": TEXT,
    "order_customer_id": DOUBLE,
    "order_date": TEXT,
    "order_id": DOUBLE,
    "order_item_cardprod_id": DOUBLE,
    "order_item_discount": DOUBLE,
    "order_item_discount_rate": DOUBLE,
    "order_item_id": DOUBLE,
    "order_item_product_price": DOUBLE,
    "order_item_profit_ratio": DOUBLE,
    "order_item_quantity": DOUBLE,
    "sales": DOUBLE,
    "order_item_total_amount": DOUBLE,
    "order_profit_per_order": DOUBLE,
    "order_region": TEXT,
    "order_state": TEXT,
    "order_status": TEXT,
    "product_card_id": DOUBLE,
    "product_category_id": DOUBLE,
    "product_name": TEXT,
    "product_price": DOUBLE,
    "shipping_date": TEXT,
    "shipping_mode": TEXT,
    "label": DOUBLE,
}
SOURCE_COLUMNS = tuple(SOURCE_TYPES)

ORDER_LINE_KEY = ("order_id", "customer_id", "product_card_id")
COORDINATES = ("latitude", "longitude")
WEATHER_COLUMNS = ("temp", "humidity", "weather")

CLEANED_TYPES = {
    "row_id": BIGINT,
    **{
        name: data_type
        for name, data_type in SOURCE_TYPES.items()
        if not name.endswith("_date")
    },
    **dict.fromkeys(ORDER_LINE_KEY, TEXT),
    "order_date_parsed": DATE,
    "shipping_date_parsed": DATE,
    "delivery_status_binary": INT,
    "delivery_time": INT,
    "weather_join_key": TEXT,
}
ENRICHED_TYPES = {**CLEANED_TYPES, "temp": DOUBLE, "humidity": DOUBLE, "weather": TEXT}

RAW_SHIPMENTS = build_schema(row_id=BIGINT, **SOURCE_TYPES)

CLEANED_SHIPMENTS = build_schema(**CLEANED_TYPES)

EXPORT_LINES = build_schema(line_id=BIGINT, file_name=TEXT, line_text=TEXT)

WEATHER_RESPONSES = build_schema(
    response_id=BIGINT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    requested_at=TIMESTAMP,
    status=INT,
    body=TEXT,
)

WEATHER_CACHE = build_schema(
    latitude=DOUBLE, longitude=DOUBLE, temp=DOUBLE, humidity=DOUBLE, weather=TEXT
)

SCORING_REQUESTS = build_schema(
    request_id=BIGINT,
    requested_at=TIMESTAMP,
    sales=DOUBLE,
    profit_per_order=DOUBLE,
    order_item_quantity=INT,
    order_item_product_price=DOUBLE,
    discount_percent=DOUBLE,
    shipping_mode=TEXT,
    ship_date=DATE,
)

PREDICTION_LOG = build_schema(
    prediction_id=BIGINT,
    model_version=TEXT,
    scored_at=TIMESTAMP,
    shipping_mode=TEXT,
    order_item_quantity=INT,
    discount_percent=DOUBLE,
    score=DOUBLE,
    label=INT,
)
