"""Test data builders for trips, files, training rows and models."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from cabstand.schemas import DROPOFF, FEATURES, PICKUP, TRIP_RECORD


def jan(day: int) -> date:
    return date(2019, 1, day)


def feb(day: int) -> date:
    return date(2019, 2, day)


def make_trip(
    pickup: str | None = "2019-01-01 08:00:00",
    seconds: int | None = 600,
    **overrides: object,
) -> dict:
    """Build a complete trip record. ``source_month`` defaults to the pickup month."""
    pickup_time = datetime.fromisoformat(pickup) if pickup else None
    row = {
        "source_month": pickup_time.date().replace(day=1) if pickup_time else jan(1),
        "landed_at": pickup_time or datetime(2019, 1, 1),
        "vendorid": 1,
        PICKUP: pickup_time,
        DROPOFF: (
            pickup_time + timedelta(seconds=seconds)
            if pickup_time and seconds is not None
            else None
        ),
        "passenger_count": 1,
        "pulocationid": 10,
        "dolocationid": 10,
        "improvement_surcharge": 0.3,
        "total_amount": 10,
        "congestion_surcharge": 2.5,
    } | overrides
    decimal_columns = [
        field.name for field in TRIP_RECORD if isinstance(field.dataType, DecimalType)
    ]
    return row | {
        name: Decimal(str(row[name]))
        for name in decimal_columns
        if row.get(name) is not None
    }


def make_training_row(
    row_id: int, duration: str | None = "00:10:00", **overrides: object
) -> dict:
    features = dict(zip(FEATURES, (1, 10, 20, 1, Decimal("0.30"), 8, 8)))
    return {"row_id": row_id, "duration": duration} | features | overrides


def make_learnable_rows(num_rows: int) -> list[dict]:
    """Build training rows whose duration is a linear function of the zone ids and pickup hour."""
    rng = np.random.default_rng(1)
    rows = []
    for row_id, (origin, destination, hour) in enumerate(
        rng.integers(1, 9, (num_rows, 3)).tolist()
    ):
        seconds = 120 * origin + 60 * destination + 30 * hour
        duration = f"00:{seconds // 60:02}:{seconds % 60:02}"
        rows.append(
            make_training_row(
                row_id,
                duration,
                pulocationid=origin,
                dolocationid=destination,
                pickup_hour=hour,
            )
        )
    return rows


def make_saved_model(model_id: int, encoded: bool = True, **overrides: object) -> dict:
    """Build a saved model record with random weights."""
    rng = np.random.default_rng(model_id)
    categories = [[1, 2, 31], [-1, 10, 20], [10, 20], [1, 2], [8, 23], []]
    input_dim = 1 + sum(map(len, categories)) if encoded else 7
    shapes = {"w1": (input_dim, 32), "b1": 32, "w2": (32, 64), "b2": 64, "w3": 64}
    return {
        "model_id": model_id,
        "saved_at": datetime(2019, 1, 1),
        "encoded": encoded,
        "fills": [2.0, 20.0, 99.0, 1.0, 0.3, 23.0, 0.0],
        "surcharge_mean": 0.25,
        "surcharge_scale": 0.5,
        "categories": categories,
        **{name: rng.normal(0, 0.2, shape).tolist() for name, shape in shapes.items()},
        "b3": 600.0,
    } | overrides


def make_package(
    package_id: int, group: str = "trip-duration", **overrides: object
) -> dict:
    return {
        "package_id": package_id,
        "model_group": group,
        "version": package_id,
        "status": "Approved",
        "created_at": datetime(2019, 1, 1),
        "model_id": 1,
    } | overrides


def make_request(
    request_id: int, body: str | None = '{"samples": [{"day": 1}]}', **overrides: object
) -> dict:
    return {
        "request_id": request_id,
        "received_at": datetime(2019, 1, 1),
        "model_group": "trip-duration",
        "content_type": "application/json",
        "accept": "application/json",
        "body": body,
    } | overrides


def to_csv_lines(
    rows: Iterable[Mapping], columns: Iterable[str] = tuple(TRIP_RECORD.names)
) -> list[str]:
    """Format ``rows`` as CSV lines, starting with a header."""
    lines = [
        ",".join("" if row.get(name) is None else str(row[name]) for name in columns)
        for row in rows
    ]
    return [",".join(columns), *lines]


def to_line_rows(files: Mapping[str, Iterable[str]]) -> list[dict]:
    """Convert a mapping of file paths to lines into line table rows."""
    return [
        {"file_path": path, "line_no": line_no, "line": line}
        for path, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def write_files(folder: Path, files: Mapping[str, Iterable[str]]) -> str:
    for name, lines in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(folder)


def write_table(path: Path, rows: Iterable[Mapping], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)
    return str(path)


def data_files(folder: Path | str) -> dict[str, int]:
    """Map the relative path of each non-hidden file under ``folder`` to its modification time."""
    paths = (path for path in Path(folder).rglob("*") if path.is_file())
    return {
        str(path.relative_to(folder)): path.stat().st_mtime_ns
        for path in paths
        if not any(
            part.startswith(("_", ".")) for part in path.relative_to(folder).parts
        )
    }


@contextmanager
def stopped_at(owner: object, method: str, after_calls: int = 0) -> Iterator[None]:
    """Patch ``method`` to fail after ``after_calls`` calls, and assert that the block raises the injected error."""
    original, calls = getattr(owner, method), []

    def inject_failure(*args: object, **kwargs: object) -> object:
        calls.append(None)
        if len(calls) > after_calls:
            raise InterruptedError("stopped for the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(owner, method, inject_failure)
        yield
