"""Score prediction requests as they are logged.

Duplicates can arrive arbitrarily late, so no watermark could safely evict Spark's streaming deduplication state.
That operator would also shuffle every duplicate of a hot key to one task. Instead, each micro-batch is deduplicated
with map-side aggregation and anti-joined against a table of processed request ids. A duplicate has the same
timestamp as its original, so only the date partitions present in the batch are read from that table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabstand.models.serving import (
    answer_requests,
    get_rejected_requests,
    explode_predictions,
)
from cabstand.operators.requests import deduplicate_requests
from cabstand.schemas import (
    DATE,
    LONG,
    MODEL_PACKAGES,
    SAMPLE_PREDICTIONS,
    SAVED_MODELS,
    SCORING_REQUESTS,
    build_schema,
)
from cabstand.session import cached
from cabstand.sinks.dated_table import DatedTable
from cabstand.sinks.results import write_result
from cabstand.sources.tables import read_or_empty, read_parquet
from cabstand.streaming.feed import Feed

PROCESSED_REQUEST_IDS = build_schema(received_date=DATE, request_id=LONG, batch=LONG)


def follow_requests(
    spark: SparkSession, feed: Feed, catalogue: str, models: str, output: str
) -> StreamingQuery:
    """Score each incoming request exactly once, using the model package serving its group at that time.

    Each micro-batch writes its own partition of ``predictions`` and ``refused``, which a replay overwrites,
    and appends its request ids to ``answered``.
    """
    feed.claim(spark, output)
    id_table = DatedTable(
        spark, f"{output}/answered", PROCESSED_REQUEST_IDS, "received_date"
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch may have already written its own ids, which must not count as duplicates.
        seen_ids = id_table.read(
            id_table.dates_in(_select_request_ids(batch_df, batch_id))
        ).filter(F.col("batch") < batch_id)
        new_requests = deduplicate_requests(batch_df).join(
            seen_ids, "request_id", "left_anti"
        )
        packages = read_parquet(spark, catalogue, MODEL_PACKAGES)
        with cached(
            answer_requests(
                new_requests, packages, read_parquet(spark, models, SAVED_MODELS)
            )
        ) as responses:
            write_result(
                explode_predictions(responses), output, f"predictions/batch={batch_id}"
            )
            write_result(
                get_rejected_requests(responses), output, f"refused/batch={batch_id}"
            )
            id_table.append(_select_request_ids(responses, batch_id))

    return feed.start(feed.read(spark, SCORING_REQUESTS), score_batch)


def read_streamed_predictions(spark: SparkSession, output: str) -> DataFrame:
    """Read all predictions that :func:`follow_requests` has written to ``output``."""
    return read_or_empty(spark, f"{output}/predictions", SAMPLE_PREDICTIONS)


def _select_request_ids(requests: DataFrame, batch_id: int) -> DataFrame:
    received_date = F.col("received_at").cast("date").alias("received_date")
    return requests.select(
        received_date, "request_id", F.lit(batch_id).cast("long").alias("batch")
    )
