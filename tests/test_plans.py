"""Check that every plan with a reference SQL query returns the same result as that query."""

from functools import partial

import pytest

from cabstand.plans import (
    daily,
    features,
    files,
    messages,
    models,
    scoring,
    stores,
    streams,
)
from cabstand.session import alongside
from tests.comparison import assert_matches_sql

PLAN_SQL_CASES = [
    pytest.param(plan, vars(module)[f"{name.upper()}_SQL"], id=name)
    for module in (daily, features, files, messages, models, scoring, stores, streams)
    for name, plan in vars(module).items()
    if callable(plan) and f"{name.upper()}_SQL" in vars(module)
]
SCHEDULED_PLANS = {
    daily.scheduled_daily_run: "no trips of 2019-01",
    stores.scheduled_publish_job: "no readable monthly file of 2019-01",
}


@pytest.mark.parametrize(("plan", "statement"), PLAN_SQL_CASES)
def test_plan_matches_reference_sql(
    spark, small_tables, odd_tables, empty_tables, plan, statement
):
    def check_plan(tables_dir: str) -> None:
        if tables_dir == empty_tables and plan in SCHEDULED_PLANS:
            with pytest.raises(LookupError, match=SCHEDULED_PLANS[plan]):
                plan(spark, tables_dir)
        else:
            assert_matches_sql(plan(spark, tables_dir), tables_dir, statement)

    # Query planning dominates the runtime, so checking three datasets concurrently takes little longer than one.
    with alongside(
        spark, partial(check_plan, odd_tables), partial(check_plan, empty_tables)
    ):
        check_plan(small_tables)
