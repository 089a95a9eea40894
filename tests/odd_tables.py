"""Edge-case test data that conforms to the schemas of the standard tables.

All data is synthetic, including the corrupted lines and the error page.
"""

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from cabstand.schemas import EXTRACT_RECORD, FEATURES, PICKUP, TRIP_RECORD
from cabstand.sources.tables import TABLE_SCHEMAS
from tests.builders import (
    to_csv_lines,
    feb,
    jan,
    to_line_rows,
    make_package,
    make_request,
    make_saved_model,
    make_training_row,
    make_trip,
    write_table,
)

TRIPS = [
    make_trip(),
    make_trip(),
    make_trip(landed_at=datetime(2019, 1, 3)),
    make_trip(landed_at=datetime(2019, 1, 2, 23, 59, 59), vendorid=2),
    *(make_trip() | {name: None} for name in TRIP_RECORD.names),
    make_trip(vendorid=2_147_483_647, total_amount=9999999999.99),
    make_trip(vendorid=-3, total_amount=-4),
    make_trip(vendorid=5, total_amount=None, landed_at=datetime(2019, 3, 1)),
    make_trip(pulocationid=None, dolocationid=None),
    *(
        make_trip(pulocationid=zone, dolocationid=zone + 1, seconds=zone)
        for zone in range(20, 34)
    ),
    make_trip("2019-01-01 23:59:59", seconds=90_000),
    make_trip("2019-01-02 00:00:00", seconds=-60, pulocationid=7, dolocationid=7),
    make_trip("2019-01-01 00:00:00", seconds=0, pulocationid=11, dolocationid=11),
    make_trip("2008-12-31 12:00:00", source_month=jan(1)),
    make_trip("2063-08-30 12:00:00", source_month=feb(1)),
    make_trip("2018-02-03 12:00:00", source_month=feb(1)),
    make_trip("2019-03-10 01:55:00", seconds=1800),
    make_trip("2019-03-10 02:30:00", seconds=3600),
    make_trip("2020-02-29 12:00:00", congestion_surcharge=None),
]

ERROR_PAGE = ["<html>", "", "<p>Not found, try again</p>"]
_HEADER, _LINE = to_csv_lines([make_trip()])
_RAW_FIELD_VALUES = {
    "vendorid": [
        "2.0",
        "-0",
        "007",
        "NaN",
        "2.00",
        "2.",
        "+2",
        "1234567890",
        "1e1",
        "nan",
        "٣",
        "\t1",
    ],
    "total_amount": [
        ".50",
        "-.5",
        "1234567890.12",
        " 7 ",
        "7.",
        ".",
        "1.234",
        "12345678901",
        "-",
        "Infinity",
    ],
    "trip_distance": ["1.23456789012345678901", "1e3"],
    "store_and_fwd_flag": [" y\r", "NaN", '"quoted'],
    "pulocationid": ["x"],
    PICKUP: [
        "2019-03-10 02:30:00",
        "2019-02-30 08:00:00",
        "2019-01-01 24:00:00",
        "2019-01-01 08:00:60",
        "2019-1-1 08:00:00",
        "2019-01-01T08:00:00",
        "2019-01-01",
    ],
}
TRIP_FILES = {
    "a/yellow_tripdata_2019-01.csv": [
        *to_csv_lines(TRIPS),
        *to_csv_lines(
            make_trip() | {name: value}
            for name, values in _RAW_FIELD_VALUES.items()
            for value in values
        ),
        "",
        " \r",
        ",",
        _LINE[:30],
        _LINE[:30],
        _LINE + _LINE,
        _LINE.replace(",", " \r, ") + " \r",
        "x" * 20_000,
    ],
    "b/c/yellow_tripdata_2019-01.csv": [
        f" Total_Amount ,Zeta,,{PICKUP.upper()},total_amount,Ärger,zeta,VendorID\r",
        "1.5,junk,,2019-01-05 10:00:00,junk,,,2\r",
        "junk,,,2019-01-05 10:00:00,1,,,junk\r",
    ],
    "yellow_tripdata_2019-02.csv": to_csv_lines(
        [make_trip("2019-01-31 08:00:00"), make_trip("2019-02-28 08:00:00")]
    ),
    "a/yellow_tripdata_2019-03.csv": [_HEADER, ""],
    "a/yellow_tripdata_2019-04.csv": ERROR_PAGE,
    "a/yellow_tripdata_2019-05.csv": ["", _HEADER, _LINE],
    "a/yellow_tripdata_2019-13.csv": [_HEADER, _LINE],
    "a/yellow_tripdata_2019-01.csv.tmp": [_HEADER, _LINE],
    "a/old_yellow_tripdata_2019-01.csv": [_HEADER, _LINE, ""],
}

_EXTRACT_ROWS = [row | {"day": "21.0", "month": 1, "counts": 2} for row in TRIPS]
EXTRACT_FILES = {
    "a/2019_01_20_df.csv": [
        *to_csv_lines(_EXTRACT_ROWS, ["", *EXTRACT_RECORD.names]),
        "",
        "0,1",
    ],
    "a/2019_02_28_df.csv": to_csv_lines(_EXTRACT_ROWS[:3], ["counts", "extra", PICKUP]),
    "a/2019_01_19_df.csv": to_csv_lines(_EXTRACT_ROWS[:1], EXTRACT_RECORD.names),
    "a/2019_02_29_df.csv": to_csv_lines(_EXTRACT_ROWS[:1], EXTRACT_RECORD.names),
    "a/2019_01_22_df.csv": ERROR_PAGE,
    "2019_01_23_df.csv": [f"day,{PICKUP}", "x,y"],
    "b/c/notes.txt": ["nothing here"],
}

DURATIONS = [
    "0 days 00:06:40",
    " 1 days 00:00:01.5  ",
    "-1 days +23:59:00",
    "-0 days 00:00:00.000000001",
    "2 days +00:00:00",
    "23:59:59",
    None,
    "",
    "  ",
    " NaT",
    "nat",
    "24:00:00",
    "+00:01:00",
    "1 day 00:01:00",
    "123456 days 00:00:00",
    "00:01:00.",
    "00:01:00.1234567890",
    "00:01:00\n",
    "\t00:01:00",
]
TRAINING_ROWS = [
    *(make_training_row(-i, duration) for i, duration in enumerate(DURATIONS, start=1)),
    *(make_training_row(i, **{FEATURES[i % 7]: None}) for i in range(21)),
    *(
        make_training_row(
            i,
            f"00:{i % 60:02}:00",
            pulocationid=i % 13 - 1,
            dolocationid=i,
            improvement_surcharge=Decimal(i % 5 - 1),
        )
        for i in range(100, 150)
    ),
    make_training_row(2**63 - 1, **dict.fromkeys(FEATURES)),
]

REPORTS = [
    '{"regression_metrics": {"mse": {"value": 360000}}}',
    '{"regression_metrics": {"mse": {"value": 3.7e5}}, "classification_metrics": {"accuracy": {"value": 7}}}',
    '{"regression_metrics": 3, "classification_metrics": {"accuracy": {"value": 0.8}}}',
    '{"regression_metrics": {"mse": {"value": "1"}}, "classification_metrics": {"accuracy": {"value": -1}}}',
    '{"classification_metrics": {"accuracy": {"value": 412345.5}}}',
    '{"classification_metrics": {"accuracy": {"value": true}}}',
    '{"Regression_Metrics": {"mse": {"value": 1}}}',
    '{"regression_metrics": [{"mse": {"value": 1}}]}',
    '{"regression_metrics": {"mse": {"value": 1}}} and more',
    '{"regression_metrics": {"mse": {"value": 1}}',
    "",
    None,
]
PACKAGES = [
    make_package(1, model_id=2),
    make_package(2, model_id=1),
    make_package(3, status="Rejected", created_at=datetime(2019, 2, 1)),
    make_package(4, status="approved", created_at=datetime(2019, 2, 1)),
    make_package(5, "plain", model_id=2, created_at=datetime(2019, 2, 1)),
    make_package(6, "plain"),
    make_package(7, "lost"),
    make_package(8, "lost", model_id=None),
    make_package(9, "unknown model", model_id=77),
    *(
        make_package(20 + i, "reports", status="Rejected", report=report)
        for i, report in enumerate(REPORTS)
    ),
]

BODIES = [
    '{"samples": [{"day": 31.0, "PULocationID": 1e1, "improvement_surcharge": -2.5}, {}, {}, {"day": 1.5}]}',
    '{"samples": [{"day": "1", "pulocationid": 10, "month": true, "pickup_hour": [8], "dropoff_hour": null}]}',
    ' {\n"other": {"samples": 1}, "samples" : [{"note": "\\"}]", "day": 2}]}\n',
    '{"samples": []}',
    json.dumps({"samples": ["bb BB\u00a0aa\u3000zz", "", " \n", "éé " * 70]}),
    '{"samples": ["aa", 1]}',
    '{"samples": ["aa", null]}',
    '{"samples": [{"day": 1}, null]}',
    '{"samples": [{"day": 1}, "aa"]}',
    '{"samples": [[{"day": 1}]]}',
    '{"samples": {"day": 1}}',
    '{"Samples": []}',
    '[{"samples": []}]',
    '{"samples": []} {"samples": []}',
    '{"samples": []}, {"samples": []}',
    '{"samples": []}]}',
    '{"samples": [{"day": 1}]',
    "{'samples': []}",
    "null",
    "",
    None,
]
EDGE_CASE_REQUESTS = [
    *(make_request(i, body) for i, body in enumerate(BODIES)),
    make_request(0, BODIES[0]),
    make_request(4, BODIES[4]),
    *(
        make_request(100 + i, BODIES[0], model_group=group)
        for i, group in enumerate(
            ["plain", "lost", "unknown model", "reports", "Plain", "plain ", None]
        )
    ),
    make_request(200, content_type=None, body=None),
    make_request(201, content_type="Application/JSON"),
    make_request(202, accept="*/*", model_group=None),
    make_request(203, accept=None, body="cut"),
]

EDGE_CASE_TEXTS = [
    "bb BB aa zz",
    "Win, WIN! win_now 4u ½¾ a b",
    "cafe\u0301s Éé éé 你好 Привет 🙂🙂",
    "aa\u00a0bb\tzz\r\naa\u2028bb\u200bzz",
    "aa " * 59 + "bb zz late",
    "a\U00020000" * 20_000,
    "",
    " ",
    None,
]
EDGE_CASE_MESSAGES = [
    {
        "message_id": i,
        "sms": EDGE_CASE_TEXTS[i % len(EDGE_CASE_TEXTS)],
        "spam": [0, 1, 0, None, 7][i % 5],
    }
    for i in range(40)
]

EDGE_CASE_ROWS = {
    "trips": TRIPS,
    "trip_lines": [
        *to_line_rows(TRIP_FILES),
        {"file_path": "yellow_tripdata_2019-06.csv", "line_no": 2, "line": _LINE},
    ],
    "extract_lines": to_line_rows(EXTRACT_FILES),
    "training_rows": TRAINING_ROWS,
    "vendor_items": [
        {
            "service_date": day,
            "vendorid": vendor,
            "day": 1,
            "month": 1,
            "total_amount": mean,
            "id": "1101",
        }
        for day, vendor, mean in [
            (jan(1), 1, Decimal(1)),
            (jan(1), 9, None),
            (date(2018, 1, 1), 1, Decimal(2)),
        ]
    ],
    "zone_items": [
        {
            "service_date": day,
            "location": zone,
            "day": 1,
            "month": 1,
            "count": Decimal(1),
            "id": "101",
        }
        for day, zone in [
            (jan(1), 10),
            (jan(1), 11),
            (jan(1), 99),
            (feb(1), 10),
            (date(2018, 2, 3), 10),
        ]
    ],
    "saved_models": [
        make_saved_model(1),
        make_saved_model(2, encoded=False, saved_at=datetime(2018, 1, 1), b3=4000.0),
        make_saved_model(3, b3=90_000.0),
    ],
    "model_packages": PACKAGES,
    "scoring_requests": EDGE_CASE_REQUESTS,
    "sms_messages": EDGE_CASE_MESSAGES,
}


def write_edge_case_tables(output_dir: Path) -> str:
    for name, rows in EDGE_CASE_ROWS.items():
        write_table(output_dir / f"{name}.parquet", rows, TABLE_SCHEMAS[name])
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    """Write empty tables, populating only ``saved_models`` because scoring requires it."""
    for name, rows in EDGE_CASE_ROWS.items():
        write_table(
            output_dir / f"{name}.parquet",
            rows if name == "saved_models" else [],
            TABLE_SCHEMAS[name],
        )
    return str(output_dir)
