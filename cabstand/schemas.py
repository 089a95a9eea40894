"""Column names and schemas for all input and output tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
MONEY = DecimalType(12, 2)
STRING = StringType()
# Meters record local time without a time zone, so results must not depend on the session time zone.
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Concatenate the schemas in ``parts`` and append ``columns`` as nullable fields."""
    fields = [field for part in parts for field in part]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in columns.items()]
    )


PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# The columns of a monthly trip file, in their usual order.
TRIP_RECORD = build_schema(
    vendorid=INT,
    tpep_pickup_datetime=TIMESTAMP_NTZ,
    tpep_dropoff_datetime=TIMESTAMP_NTZ,
    passenger_count=INT,
    trip_distance=DOUBLE,
    ratecodeid=INT,
    store_and_fwd_flag=STRING,
    pulocationid=INT,
    dolocationid=INT,
    payment_type=INT,
    fare_amount=MONEY,
    extra=MONEY,
    mta_tax=MONEY,
    tip_amount=MONEY,
    tolls_amount=MONEY,
    improvement_surcharge=MONEY,
    total_amount=MONEY,
    congestion_surcharge=MONEY,
)
TRIPS = build_schema(
    build_schema(source_month=DATE, landed_at=TIMESTAMP_NTZ), TRIP_RECORD
)
KEYED_TRIPS = build_schema(
    build_schema(trip_id=STRING, occurrence=LONG, service_date=DATE), TRIPS
)
INGESTED_TRIPS = build_schema(
    build_schema(file_path=STRING, source_month=DATE, service_date=DATE), TRIP_RECORD
)

FILE_LINES = build_schema(file_path=STRING, line_no=LONG, line=STRING)
QUARANTINE = build_schema(
    file_date=DATE, file_path=STRING, line=STRING, reason=STRING, bad_column=STRING
)

# Grouping keys that aggregate each date's trips into extract rows. They also define the extract's sort order.
EXTRACT_KEYS = (
    PICKUP,
    DROPOFF,
    "passenger_count",
    "pulocationid",
    "dolocationid",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
)
EXTRACT_RECORD = build_schema(
    build_schema(day=INT),
    StructType([TRIP_RECORD[name] for name in EXTRACT_KEYS]),
    month=INT,
    counts=LONG,
)
EXTRACT = build_schema(build_schema(service_date=DATE), EXTRACT_RECORD)
GATHERED_EXTRACTS = build_schema(
    build_schema(file_path=STRING, extract_date=DATE), EXTRACT_RECORD
)

VENDOR_MEANS = build_schema(
    service_date=DATE, vendorid=INT, day=INT, month=INT, total_amount=DOUBLE
)
ZONE_ACTIVITY = build_schema(
    service_date=DATE, locationid=INT, day=INT, month=INT, count=LONG
)

# Key-value stores expect numbers as decimals.
VENDOR_ITEMS = build_schema(
    service_date=DATE,
    vendorid=INT,
    day=INT,
    month=INT,
    total_amount=DecimalType(38, 18),
    id=STRING,
)
ZONE_ITEMS = build_schema(
    service_date=DATE,
    location=INT,
    day=INT,
    month=INT,
    count=DecimalType(20, 0),
    id=STRING,
)

# Duration model features, in the input order of a network without feature encoding.
FEATURES = (
    "day",
    "pulocationid",
    "dolocationid",
    "month",
    "improvement_surcharge",
    "pickup_hour",
    "dropoff_hour",
)
SURCHARGE = "improvement_surcharge"
CATEGORICAL_FEATURES = tuple(name for name in FEATURES if name != SURCHARGE)
LABEL = "duration_seconds"

TRAINING_ROWS = build_schema(
    build_schema(row_id=LONG),
    build_schema(**{name: MONEY if name == SURCHARGE else INT for name in FEATURES}),
    duration=STRING,
)
DATASET = build_schema(
    build_schema(row_id=LONG, split=STRING),
    build_schema(**{name: DOUBLE if name == SURCHARGE else INT for name in FEATURES}),
    duration_seconds=DOUBLE,
)

SAVED_MODELS = build_schema(
    model_id=LONG,
    saved_at=TIMESTAMP_NTZ,
    encoded=BOOLEAN,
    fills=ArrayType(DOUBLE),
    surcharge_mean=DOUBLE,
    surcharge_scale=DOUBLE,
    categories=ArrayType(ArrayType(INT)),
    w1=ArrayType(ArrayType(DOUBLE)),
    b1=ArrayType(DOUBLE),
    w2=ArrayType(ArrayType(DOUBLE)),
    b2=ArrayType(DOUBLE),
    w3=ArrayType(DOUBLE),
    b3=DOUBLE,
)
SCORED_TRIPS = build_schema(
    build_schema(service_date=DATE),
    StructType(
        [
            TRIP_RECORD[name]
            for name in (PICKUP, DROPOFF, "pulocationid", "dolocationid", SURCHARGE)
        ]
    ),
    duration_seconds=DOUBLE,
    prediction=DOUBLE,
)
MODEL_ERRORS = build_schema(model_id=LONG, test_rows=LONG, mse=DOUBLE)
DAILY_MODEL_ERRORS = build_schema(service_date=DATE, trip_count=LONG, mse=DOUBLE)

# ``registration`` identifies the run that appended a package. It is null for externally added packages.
MODEL_PACKAGES = build_schema(
    package_id=LONG,
    model_group=STRING,
    version=LONG,
    status=STRING,
    created_at=TIMESTAMP_NTZ,
    model_id=LONG,
    report=STRING,
    registration=STRING,
)

# Path to each metric's value in a package's JSON report.
METRIC_PATHS = {
    "mse": ("regression_metrics", "mse", "value"),
    "accuracy": ("classification_metrics", "accuracy", "value"),
}

SCORING_REQUESTS = build_schema(
    request_id=LONG,
    received_at=TIMESTAMP_NTZ,
    model_group=STRING,
    content_type=STRING,
    accept=STRING,
    body=STRING,
)
SAMPLE_PREDICTIONS = build_schema(
    request_id=LONG, position=INT, package_id=LONG, prediction=DOUBLE
)

SMS_MESSAGES = build_schema(message_id=LONG, sms=STRING, spam=INT)
VOCABULARY = build_schema(token=STRING, token_id=INT, occurrences=LONG)
