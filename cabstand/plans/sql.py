"""Common table expressions (CTEs) shared by the plans' reference SQL queries.

They express each computation as directly as possible and share no logic with the Spark code they validate.
"""

from collections.abc import Sequence

from pyspark.sql.types import StructType

from cabstand.schemas import EXTRACT_RECORD, TRIP_RECORD

EXTRACT_KEYS = """tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, pulocationid, dolocationid,
    improvement_surcharge, total_amount, congestion_surcharge"""
KEYS_NOT_NULL = " AND ".join(
    f"{key.strip()} IS NOT NULL" for key in EXTRACT_KEYS.split(",")
)
DAY_AND_MONTH = "day(service_date)::INT AS day, month(service_date)::INT AS month"
TRIP_SECONDS = "date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime)"
MEAN_AMOUNT = "sum(total_amount)::DOUBLE / count(total_amount)"


def daily_results_ctes(source: str = "trips") -> str:
    """Build CTEs that assign service dates to trips and derive daily vendor and zone aggregates, extracts and items."""
    return f"""
booked AS (
    SELECT *, CASE WHEN day(tpep_pickup_datetime) <= day(last_day(source_month))
        THEN source_month + (day(tpep_pickup_datetime) - 1)::INT END AS service_date
    FROM {source}
),
dated AS (SELECT * FROM booked WHERE service_date IS NOT NULL),
vendor_means AS (
    SELECT service_date, vendorid, {DAY_AND_MONTH}, {MEAN_AMOUNT} AS total_amount
    FROM dated WHERE vendorid IS NOT NULL GROUP BY service_date, vendorid
),
starts AS (SELECT service_date, pulocationid AS locationid, count(*) AS pickups FROM dated GROUP BY ALL),
ends AS (SELECT service_date, dolocationid AS locationid, count(*) AS dropoffs FROM dated GROUP BY ALL),
stays AS (
    SELECT service_date, pulocationid AS locationid, count(*) AS same_zone
    FROM dated WHERE pulocationid = dolocationid GROUP BY ALL
),
zone_activity AS (
    SELECT service_date, locationid, {DAY_AND_MONTH}, pickups + dropoffs - same_zone AS count
    FROM starts JOIN ends USING (service_date, locationid) JOIN stays USING (service_date, locationid)
),
zone_flows AS (
    SELECT *, pickups + dropoffs - same_zone AS trip_count FROM (
        SELECT service_date, locationid, coalesce(pickups, 0) AS pickups, coalesce(dropoffs, 0) AS dropoffs,
            coalesce(same_zone, 0) AS same_zone
        FROM starts FULL JOIN ends USING (service_date, locationid)
            FULL JOIN stays USING (service_date, locationid)
    ) WHERE locationid IS NOT NULL
),
extracts AS (
    SELECT service_date, day(service_date)::INT AS day, {EXTRACT_KEYS}, month(service_date)::INT AS month,
        count(*) AS counts
    FROM dated WHERE {KEYS_NOT_NULL} GROUP BY ALL
),
new_vendor_items AS (
    SELECT *, (row_number() OVER (PARTITION BY service_date ORDER BY vendorid) - 1
        + 100 * month + day + 1000 * vendorid::BIGINT)::VARCHAR AS id
    FROM vendor_means
),
new_zone_items AS (
    SELECT service_date, locationid AS location, day, month, count::DECIMAL(20, 0) AS count,
        (row_number() OVER (PARTITION BY service_date ORDER BY locationid) - 1
            + 100 * month + day)::VARCHAR AS id
    FROM zone_activity
)"""


RESULT_SIZES = """
SELECT today AS service_date,
    (SELECT count(*) FROM vendor_means WHERE service_date = today) AS vendor_rows,
    (SELECT count(*) FROM zone_activity WHERE service_date = today) AS zone_rows,
    (SELECT coalesce(sum(count), 0)::BIGINT FROM zone_activity WHERE service_date = today) AS zone_trips,
    (SELECT count(*) FROM extracts WHERE service_date = today) AS extract_rows,
    (SELECT coalesce(sum(counts), 0)::BIGINT FROM extracts WHERE service_date = today) AS extract_trips
FROM calendar"""

UPSERTED_VENDOR_ITEMS = """
SELECT * FROM new_vendor_items
UNION ALL
SELECT service_date, vendorid, day, month, total_amount::VARCHAR::DOUBLE, id
FROM vendor_items ANTI JOIN new_vendor_items USING (service_date, vendorid)"""

# Maps each Spark type to the regex its CSV values must match and the equivalent SQL type.
_TYPE_PATTERNS = {
    "int": (r"-?[0-9]{1,9}(\.0)?", "INT"),
    "bigint": (r"-?[0-9]{1,9}(\.0)?", "BIGINT"),
    "decimal(12,2)": (r"-?([0-9]{1,10}|[0-9]{0,10}\.[0-9]{1,2})", "DECIMAL(12, 2)"),
    "double": (r"-?([0-9]{1,10}|[0-9]{0,10}\.[0-9]+)", "DOUBLE"),
    "timestamp_ntz": (
        "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}",
        "TIMESTAMP",
    ),
    "string": ("(?s).*", "VARCHAR"),
}


def _validated_lines_ctes(
    table: str,
    name_regex: str,
    date_format: str,
    schema: StructType,
    columns: Sequence[str],
) -> str:
    """Build CSV CTEs: raw ``lines``, ``files`` with headers, ``checked`` lines of usable files and valid ``good`` rows."""
    raw_exprs, typed_exprs = [], []
    for field in schema:
        pattern, sql_type = _TYPE_PATTERNS[field.dataType.simpleString()]
        raw_col = f"{field.name}_text"
        raw_exprs.append(
            f"nullif(nullif(fields[list_position(names, '{field.name}')], ''), 'NaN') AS {raw_col}"
        )
        cast_expr = f"try_cast({raw_col} AS {sql_type})"
        typed_exprs.append(
            f"CASE WHEN regexp_full_match({raw_col}, '{pattern}') THEN {cast_expr} END AS {field.name}"
        )
    invalid_cases = (
        f"WHEN {column}_text IS NOT NULL AND {column} IS NULL THEN '{column}'"
        for column in columns
    )
    return f"""
lines AS (
    SELECT *, list_transform(string_split(line, ','), lambda field: trim(field, ' ' || chr(13))) AS fields,
        line_no > 1 AND trim(line, ' ' || chr(13)) <> '' AS is_data
    FROM {table}
),
files AS (
    SELECT *, coalesce(list_contains(names, 'tpep_pickup_datetime'), false) AS readable FROM (
        SELECT file_path, regexp_extract(file_path, '^(.*)/', 1) AS folder,
            try_strptime(regexp_extract(file_path, '(?:^|/){name_regex}$', 1), '{date_format}')::DATE AS file_date,
            list_transform(any_value(fields) FILTER (line_no = 1), lambda field: lower(field)) AS names
        FROM lines GROUP BY file_path
    )
),
typed AS (
    SELECT *, {", ".join(typed_exprs)} FROM (
        SELECT file_path, file_date, line, len(fields) = len(names) AS complete, {", ".join(raw_exprs)}
        FROM lines JOIN files USING (file_path) WHERE is_data AND readable AND file_date IS NOT NULL
    )
),
checked AS (
    SELECT *, CASE WHEN NOT complete THEN 'field_count' WHEN bad_column IS NOT NULL THEN 'invalid_value' END
        AS reason
    FROM (SELECT *, CASE WHEN NOT complete THEN NULL {" ".join(invalid_cases)} END AS bad_column FROM typed)
),
good AS (SELECT file_path, file_date, {", ".join(schema.names)} FROM checked WHERE reason IS NULL)"""


def monthly_files_ctes(columns: Sequence[str] = tuple(TRIP_RECORD.names)) -> str:
    """Build CTEs that parse monthly files, validate the values in ``columns`` and compute the daily results."""
    ctes = _validated_lines_ctes(
        "trip_lines",
        r"yellow_tripdata_([0-9]{4}-[0-9]{2})\.csv",
        "%Y-%m",
        TRIP_RECORD,
        columns,
    )
    return f"{ctes},{daily_results_ctes('(SELECT * RENAME (file_date AS source_month) FROM good)')}"


EXTRACT_FILES = _validated_lines_ctes(
    "extract_lines",
    r"([0-9]{4}_[0-9]{2}_[0-9]{2})_df\.csv",
    "%Y_%m_%d",
    EXTRACT_RECORD,
    EXTRACT_RECORD.names,
)

FEATURES = "day, pulocationid, dolocationid, month, improvement_surcharge, pickup_hour, dropoff_hour"

# ``readings`` parses each training row's label into seconds; ``labelled`` keeps valid rows and assigns a split.
TRAINING_ROWS = r"""
readings AS (
    SELECT row_id, day, pulocationid, dolocationid, month,
        improvement_surcharge::DOUBLE AS improvement_surcharge, pickup_hour, dropoff_hour,
        86400 * coalesce(try_cast(part.d AS BIGINT), 0) + 3600 * try_cast(part.h AS BIGINT)
            + 60 * try_cast(part.m AS BIGINT) + try_cast(part.s AS DOUBLE) AS duration_seconds
    FROM (
        SELECT *, regexp_extract(
            duration,
            '^ *(?:(-?[0-9]{1,5}) days \+?)?([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9](?:\.[0-9]{1,9})?) *$',
            ['d', 'h', 'm', 's']
        ) AS part
        FROM training_rows
    )
),
labelled AS (
    SELECT row_id,
        CASE WHEN ('0x' || md5('40:' || row_id)[:8])::BIGINT % 100 < 30 THEN 'test' ELSE 'train' END AS split,
        * EXCLUDE (row_id)
    FROM readings WHERE duration_seconds IS NOT NULL
)"""

LATEST_MODEL = (
    "(SELECT model_id FROM saved_models ORDER BY saved_at DESC, model_id DESC LIMIT 1)"
)


def scoring_ctes(query: str) -> str:
    """Build ``scored``, which adds a ``prediction`` to a ``query`` providing ``model_id`` and the seven features."""
    return f"""
filled AS MATERIALIZED (
    SELECT r.*, list_transform([{FEATURES}]::DOUBLE[], lambda given, i: coalesce(given, fills[i])) AS x
    FROM ({query}) r JOIN saved_models USING (model_id)
),
cases AS MATERIALIZED (SELECT row_number() OVER () AS case_id, * FROM (SELECT DISTINCT model_id, x FROM filled)),
given AS (SELECT case_id, model_id, generate_subscripts(x, 1) AS place, unnest(x) AS value FROM cases),
one_hot AS (
    SELECT *, 1 + row_number() OVER (PARTITION BY model_id ORDER BY place, value) AS input FROM (
        SELECT model_id, place, unnest(known)::DOUBLE AS value
        FROM (SELECT model_id, unnest([1, 2, 3, 4, 6, 7]) AS place, unnest(categories) AS known FROM saved_models)
    )
),
inputs AS (
    SELECT case_id, model_id, CASE WHEN NOT encoded THEN place WHEN place = 5 THEN 1 ELSE input END AS input,
        CASE WHEN NOT encoded THEN value WHEN place = 5 THEN (value - surcharge_mean) / surcharge_scale ELSE 1 END
            AS signal
    FROM given JOIN saved_models USING (model_id) LEFT JOIN one_hot USING (model_id, place, value)
),
first_layer AS (
    SELECT model_id, input, generate_subscripts(b1, 1) AS unit, unnest(weights) AS weight, unnest(b1) AS bias
    FROM (SELECT model_id, b1, generate_subscripts(w1, 1) AS input, unnest(w1) AS weights FROM saved_models)
),
later_layers AS MATERIALIZED (
    SELECT model_id, list_transform(w2, lambda weights: weights[unit]) AS weights, b2[unit] AS bias,
        w3[unit] AS output_weight, b3
    FROM (SELECT *, generate_subscripts(b2, 1) AS unit FROM saved_models)
),
hidden AS (
    SELECT case_id, model_id, list(activation ORDER BY unit) AS activations FROM (
        SELECT case_id, model_id, unit, greatest(0, sum(signal * weight) + any_value(bias)) AS activation
        FROM inputs JOIN first_layer USING (model_id, input) GROUP BY ALL
    ) GROUP BY ALL
),
outputs AS (
    SELECT case_id,
        sum(tanh(list_dot_product(activations, weights) + bias) * output_weight) + any_value(b3) AS prediction
    FROM hidden JOIN later_layers USING (model_id) GROUP BY case_id
),
scored AS (SELECT filled.*, prediction FROM filled JOIN cases USING (model_id, x) JOIN outputs USING (case_id))"""


SCORED_TRIPS = f"""{daily_results_ctes()},
{scoring_ctes(f'''
    SELECT *, {DAY_AND_MONTH}, hour(tpep_pickup_datetime) AS pickup_hour,
        hour(tpep_dropoff_datetime) AS dropoff_hour, {TRIP_SECONDS}::DOUBLE AS duration_seconds,
        {LATEST_MODEL} AS model_id
    FROM dated''')}"""

SERVING_PACKAGES = """
serving AS (
    SELECT model_group, package_id, version, created_at, model_id FROM model_packages WHERE status = 'Approved'
    QUALIFY row_number() OVER (PARTITION BY model_group ORDER BY created_at DESC, version DESC) = 1
)"""


def json_number(document: str, path: str) -> str:
    """Build a SQL expression for the number at ``path`` in a valid JSON document, or null if there is none."""
    is_number = f"json_type({document}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN json_extract({document}, '{path}')::DOUBLE END"


def requests_cte(sample_type: str) -> str:
    """Build the deduplicated ``requests`` CTE; ``samples`` is null unless all have the JSON type ``sample_type``."""
    return f"""
requests AS (
    SELECT *, CASE WHEN len(list_filter(members, lambda m: json_type(m) IS DISTINCT FROM '{sample_type}')) = 0
        THEN members END AS samples
    FROM (
        SELECT *, CASE WHEN json_type(document, '$.samples') = 'ARRAY'
            THEN json_extract(document, '$.samples[*]') END AS members
        FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM scoring_requests)
    )
)"""


_SAMPLE_FIELDS = FEATURES.replace("pulocationid", "PULocationID").replace(
    "dolocationid", "DOLocationID"
)

TRIP_SAMPLES = f"""{requests_cte("OBJECT")},
trip_samples AS (
    SELECT request_id, model_group, accept, position,
        {", ".join(f"{json_number('member', f'$.{name}')} AS {name.lower()}" for name in _SAMPLE_FIELDS.split(", "))}
    FROM (
        SELECT request_id, model_group, accept, (generate_subscripts(samples, 1) - 1)::INT AS position,
            unnest(samples) AS member
        FROM requests WHERE content_type = 'application/json'
    )
)"""
