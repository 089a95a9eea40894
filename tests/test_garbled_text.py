"""Fuzz tests comparing CSV, duration and JSON parsing with pure Python reference parsers on synthetic input."""

import json
import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cabstand.functions.durations import parse_duration
from cabstand.operators.catalogue import apply_quality_gate, with_report_metrics
from cabstand.operators.requests import (
    SAMPLE_FIELDS,
    parse_text_samples,
    parse_trip_samples,
)
from cabstand.schemas import (
    DOUBLE,
    FILE_LINES,
    INT,
    MONEY,
    STRING,
    TRIP_RECORD,
    TIMESTAMP_NTZ,
    build_schema,
)
from cabstand.session import create_small_dataframe
from cabstand.sources.csv_lines import (
    validate_lines,
    is_valid_record,
    get_rejected_lines,
)
from cabstand.sources.file_kinds import MONTHLY_TRIP_FILES
from cabstand.sources.lines import from_numbered_lines
from tests.builders import to_line_rows
from tests.comparison import assert_same_rows

SAMPLE_CSV_LINE = "1,2020-02-29 23:59:50,2019-04-30 00:10:09,2.0,.75,,N,123456789,-7,NaN,-.5,7,0.5,1234567890.12,0,0.3,20.76,2.5"
JSON_FRAGMENTS = [
    *"{}[]\",:\\ \t\n-+.0179eE'/",
    "null",
    "true",
    "NaN",
    "{}",
    '"x"',
    "\\u00e9",
]


def generate_fuzzed_strings(
    originals: list[str], fragments: list[str], count: int = 4000
) -> list[str]:
    """Return copies of ``originals`` with random deletions, or insertions and replacements from ``fragments``."""
    rng, texts = random.Random(7), []
    for _ in range(count):
        text = rng.choice(originals)
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", *fragments])
                + text[position + rng.randrange(2) :]
            )
        texts.append(text)
    return texts


def parse_digits(text: str, min_digits: int, max_digits: int) -> int:
    if not min_digits <= len(text) <= max_digits or set(text) - set("0123456789"):
        raise ValueError(text)
    return int(text or 0)


def parse_field(text: str, data_type: object) -> object:
    if text in ("", "NaN"):
        return None
    if data_type == STRING:
        return text
    if data_type == TIMESTAMP_NTZ:
        timestamp = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        if str(timestamp) != text:
            raise ValueError(text)
        return timestamp
    if data_type == INT:
        parse_digits(text.removeprefix("-").removesuffix(".0"), 1, 9)
        return int(float(text))
    integer_part, point, fraction = text.removeprefix("-").partition(".")
    parse_digits(integer_part, 1 - len(point), 10)
    parse_digits(fraction, len(point), 2 if data_type == MONEY else len(text))
    return float(text) if data_type == DOUBLE else Decimal(text)


def parse_duration_seconds(text: str) -> float | None:
    days, separator, time_part = text.strip(" ").rpartition(" days ")
    time_part, point, fraction = (
        time_part.removeprefix("+") if separator else time_part
    ).partition(".")
    try:
        parse_digits(days.removeprefix("-"), bool(separator), 5)
        parse_digits(fraction, len(point), 9)
        hours, minutes, seconds = (
            parse_digits(part, 2, 2) for part in time_part.split(":")
        )
    except ValueError:
        return None
    in_range = hours < 24 and minutes < 60 and seconds < 60
    return (
        86400 * int(days or 0)
        + 3600 * hours
        + 60 * minutes
        + float(f"{seconds}.{fraction}")
        if in_range
        else None
    )


def extract_json_value(text: str, *path: str) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_int=float, parse_constant=reject_constant)
    except ValueError:
        return None
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def float_or_none(value: object) -> float | None:
    return value if isinstance(value, float) else None


def parse_samples(text: str, sample_type: type) -> list | None:
    samples = extract_json_value(text, "samples")
    return (
        samples
        if isinstance(samples, list)
        and all(isinstance(sample, sample_type) for sample in samples)
        else None
    )


@pytest.fixture
def table_of(spark):
    return lambda texts: create_small_dataframe(
        spark, ({"text": text} for text in texts), build_schema(text=STRING)
    ).repartition(2)


def test_csv_lines_are_parsed_or_rejected_with_first_error(spark):
    lines = generate_fuzzed_strings(
        [SAMPLE_CSV_LINE], [*"0139-+.,: \r\te٣", "NaN", ".0"]
    )
    expected_valid = []
    expected_rejected = []
    for line in lines:
        fields = [field.strip(" \r") for field in line.split(",")]
        values = []
        if len(fields) != len(TRIP_RECORD):
            expected_rejected.append((line, "field_count", None))
            continue
        try:
            for text, column in zip(fields, TRIP_RECORD):
                values.append(parse_field(text, column.dataType))
            expected_valid.append(values)
        except ValueError:
            expected_rejected.append(
                (line, "invalid_value", TRIP_RECORD.names[len(values)])
            )

    rows = to_line_rows(
        {"yellow_tripdata_2019-01.csv": [",".join(TRIP_RECORD.names), *lines]}
    )
    files = from_numbered_lines(create_small_dataframe(spark, rows, FILE_LINES))
    assert min(len(expected_valid), len(expected_rejected)) > 1000
    assert_same_rows(
        validate_lines(files, MONTHLY_TRIP_FILES)
        .filter(is_valid_record())
        .select(TRIP_RECORD.names),
        expected_valid,
    )
    for selected_columns in (None, ()):
        rejected_df = get_rejected_lines(
            validate_lines(files, MONTHLY_TRIP_FILES, selected_columns)
        )
        assert_same_rows(
            rejected_df.select("line", "reason", "bad_column"), expected_rejected
        )


def test_parse_duration_accepts_only_valid_input(table_of):
    texts = generate_fuzzed_strings(
        ["00:06:40", " 12345 days 23:59:59.123456789 ", "-1 days +09:00:00.5"],
        [*"0269-+.: \t\nD", "days"],
    )
    parsed_df = table_of(texts).select("text", parse_duration(F.col("text")))
    assert_same_rows(
        parsed_df, [(text, parse_duration_seconds(text)) for text in texts]
    )


def test_parse_trip_samples_matches_strict_json_parser(table_of):
    body = '{"samples": [{"day": 17, "month": -1.5e1, "x": [1, {}]}, {"PULocationID": "7", "day": 0.30}], "y": null}'
    for text, samples in (
        table_of(generate_fuzzed_strings([body], JSON_FRAGMENTS))
        .select("text", parse_trip_samples(F.col("text")))
        .collect()
    ):
        expected = parse_samples(text, dict)
        features = expected and [
            tuple(float_or_none(sample.get(name)) for name in SAMPLE_FIELDS)
            for sample in expected
        ]
        assert samples == features, text


def test_parse_text_samples_matches_strict_json_parser(table_of):
    bodies = generate_fuzzed_strings(
        ['{"samples": ["a\\n\\"b\\"", "", "7"]}', '{"samples": []}'], JSON_FRAGMENTS
    )
    for text, samples in (
        table_of(bodies).select("text", parse_text_samples(F.col("text"))).collect()
    ):
        assert samples == parse_samples(text, str), text


def test_report_metrics_match_strict_json_parser(table_of):
    report = '{"regression_metrics": {"mse": {"value": 1250.5, "standard_deviation": "NaN"}}, "notes": [1]}'
    for text, mse, accuracy in with_report_metrics(
        table_of(generate_fuzzed_strings([report], JSON_FRAGMENTS)).toDF("report")
    ).collect():
        assert (mse, accuracy) == (
            float_or_none(
                extract_json_value(text, "regression_metrics", "mse", "value")
            ),
            None,
        ), text


def test_duplicate_keys_in_nested_objects_do_not_invalidate_request(table_of):
    bodies = [
        '{"samples":[{"day":{"a":1,"a":2},"month":2}]}',
        '{"samples":[{"day":3}],"_seal":{"a":1,"a":1}}',
    ]
    injected_body = '{"samples":[{"day":4}]},{"_seal":0}'
    samples_df = table_of([*bodies, injected_body, injected_body + "]}"]).select(
        F.inline(parse_trip_samples(F.col("text")))
    )
    assert_same_rows(samples_df.select("day", "month"), [(None, 2.0), (3.0, None)])


def test_quality_gate_selects_metric_by_json_type(table_of):
    accuracy_json = '"classification_metrics":{"accuracy":{"value":0.9}}'
    expected = {
        '{"regression_metrics":{"mse":{"value":5,"note":1,"note":2}}}': (
            "mse",
            5.0,
            True,
        ),
        '{"regression_metrics":{"mse":{"value":1e999}},'
        + accuracy_json
        + "}": ("mse", float("inf"), False),
        '{"regression_metrics":{"mse":{"value":"Infinity"}},'
        + accuracy_json
        + "}": ("accuracy", 0.9, True),
        '{"regression_metrics":[{"mse":{"value":5}}],'
        + accuracy_json
        + "}": ("accuracy", 0.9, True),
    }
    result_df = apply_quality_gate(
        table_of(expected).selectExpr("text AS package_id", "text AS report")
    )
    assert {
        row.package_id: (row.metric, row.value, row.admitted)
        for row in result_df.collect()
    } == expected
