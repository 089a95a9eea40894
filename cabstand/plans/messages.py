"""Plans for SMS vocabulary building, sequence encoding and spam classification."""

from pyspark.sql import DataFrame, SparkSession

from cabstand.jobs import messages as jobs
from cabstand.operators import vocabulary
from cabstand.plans import sql
from cabstand.session import new_workspace_path, repartition_if_small
from cabstand.sources.tables import load_table, get_table_path

_TOKENS_SQL = r"regexp_extract_all(lower(coalesce(sms, '')), '[\pL\pN_]{2,}')"
_WORDS_SQL = r"regexp_extract_all(coalesce(sms, ''), '[^\pZ\t-\r\x85]+')"
_VOCABULARY_SQL = f"""
vocabulary AS (
    SELECT token, (row_number() OVER (ORDER BY token) - 1)::INT AS token_id, occurrences FROM (
        SELECT token, count(*) AS occurrences FROM (SELECT unnest({_TOKENS_SQL}) AS token FROM sms_messages)
        GROUP BY token ORDER BY occurrences DESC, token LIMIT 2000
    )
)"""
_REQUEST_TEXTS_SQL = f"""{sql.requests_cte("VARCHAR")},
accepted AS (
    SELECT * FROM requests
    WHERE samples IS NOT NULL AND content_type = 'application/json' AND accept = 'application/json'
),
texts AS (
    SELECT request_id, (generate_subscripts(samples, 1) - 1)::INT AS position, unnest(samples) ->> '$' AS sms
    FROM accepted
)"""


def _predictions_sql(source: str, keys: str) -> str:
    """Build CTEs that fit naive Bayes on the ``labelled`` train split and score ``source`` into ``verdicts``."""
    return f"""
labelled AS (
    SELECT *, ('0x' || md5('40:' || message_id)[:8])::BIGINT % 100 < 30 AS is_test
    FROM sms_messages WHERE sms IS NOT NULL AND spam IN (0, 1)
),
smoothed AS (
    SELECT token, 1 + count(*) FILTER (spam = 1) AS in_spam, 1 + count(*) FILTER (spam = 0) AS in_other
    FROM (SELECT spam, unnest({_TOKENS_SQL}) AS token FROM labelled WHERE NOT is_test)
    GROUP BY token ORDER BY count(*) DESC, token LIMIT 2000
),
ratios AS (
    SELECT token, (in_spam / sum(in_spam) OVER ()) / (in_other / sum(in_other) OVER ()) AS ratio FROM smoothed
),
prior AS (
    SELECT ln((1 + count(*) FILTER (spam = 1)) / (1 + count(*) FILTER (spam = 0))) FROM labelled WHERE NOT is_test
),
evidence AS (
    SELECT {keys}, (FROM prior) + coalesce(sum(round(ln(ratio) * 2 ** 32) / 2 ** 32), 0) AS log_odds
    FROM (SELECT {keys}, unnest({_TOKENS_SQL} || [NULL]) AS token FROM {source}) LEFT JOIN ratios USING (token)
    GROUP BY {keys}
),
verdicts AS (
    SELECT {keys}, 1 / (1 + exp(-log_odds)) AS probability, (probability > 0.5)::INT AS predicted FROM evidence
)"""


def _sequences_sql(source: str, keys: str, tokens_expr: str, first_id: int = 0) -> str:
    """Build CTEs ending in ``sequences``, with the ``token_ids`` and ``token_count`` of each ``source`` row."""
    return f"""
{_VOCABULARY_SQL},
sequences AS (
    SELECT {keys}, list(coalesce(token_id + {first_id}, 0) ORDER BY place) AS token_ids, token_count FROM (
        SELECT {keys}, len(pieces)::INT AS token_count, unnest(range(60)) AS place, unnest(pieces[:60]) AS token
        FROM (SELECT *, {tokens_expr} AS pieces FROM {source})
    ) LEFT JOIN vocabulary USING (token) GROUP BY ALL
)"""


def sms_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """Build a vocabulary of the 2,000 most frequent tokens, with ids assigned alphabetically."""
    return jobs.save_vocabulary(
        spark, get_table_path(tables, "sms_messages"), new_workspace_path(spark)
    )


SMS_VOCABULARY_SQL = f"WITH {_VOCABULARY_SQL} SELECT * FROM vocabulary"


def sms_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Encode each message as 60 word ids, looking up words without normalization."""
    return vocabulary.encode_word_sequences(
        _load_messages(spark, tables), _build_vocabulary_tokens(spark, tables)
    )


SMS_SEQUENCES_SQL = f"""
WITH {_sequences_sql("sms_messages", "message_id", _WORDS_SQL)}
SELECT message_id, token_ids FROM sequences"""


def sms_sequences_reserved_zero(spark: SparkSession, tables: str) -> DataFrame:
    """Encode each message as 60 token ids, with 0 reserved for padding and unknown tokens."""
    return vocabulary.encode_token_sequences(
        _load_messages(spark, tables), _build_vocabulary_tokens(spark, tables)
    )


SMS_SEQUENCES_RESERVED_ZERO_SQL = f"""
WITH {_sequences_sql("sms_messages", "message_id", _TOKENS_SQL, first_id=1)}
SELECT * FROM sequences"""


def sms_request_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Build a JSON response of id sequences for each text request."""
    requests = load_table(spark, tables, "scoring_requests")
    return vocabulary.build_sequence_responses(
        requests, _build_vocabulary_tokens(spark, tables)
    )


SMS_REQUEST_SEQUENCES_SQL = f"""
WITH {_REQUEST_TEXTS_SQL},
{_sequences_sql("texts", "request_id, position", _WORDS_SQL)}
SELECT request_id, count(position)::INT AS sample_count,
    '[' || coalesce(string_agg(token_ids::VARCHAR, ', ' ORDER BY position), '') || ']' AS response
FROM accepted LEFT JOIN sequences USING (request_id) GROUP BY request_id"""


def sms_spam_job(spark: SparkSession, tables: str) -> DataFrame:
    """Train a spam classifier and return its prediction for each held-out message."""
    return jobs.train_spam_classifier(
        spark, get_table_path(tables, "sms_messages"), new_workspace_path(spark)
    )


SMS_SPAM_JOB_SQL = f"""
WITH {_predictions_sql("(SELECT * FROM labelled WHERE is_test)", "message_id, spam")}
SELECT * FROM verdicts"""


def sms_request_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Train a spam classifier and classify each text in the logged requests."""
    output = new_workspace_path(spark)
    jobs.train_spam_classifier(spark, get_table_path(tables, "sms_messages"), output)
    return jobs.classify_requests(
        spark, get_table_path(tables, "scoring_requests"), f"{output}/model", output
    )


SMS_REQUEST_VERDICTS_SQL = f"""
WITH {_REQUEST_TEXTS_SQL}, {_predictions_sql("texts", "request_id, position")}
SELECT * FROM verdicts"""


def _load_messages(spark: SparkSession, tables: str) -> DataFrame:
    return repartition_if_small(load_table(spark, tables, "sms_messages"), "message_id")


def _build_vocabulary_tokens(spark: SparkSession, tables: str) -> list[str]:
    return vocabulary.collect_vocabulary_tokens(
        vocabulary.build_vocabulary(load_table(spark, tables, "sms_messages"))
    )
