"""Click histories against a version that compares every pair of rows."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from clickwell.operators.history import click_history
from clickwell.plans import encoding
from tests.helpers import compare_with_sql


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_history_matches_sql(spark, which, request):
    data_dir = request.getfixturevalue(which)
    compare_with_sql(encoding.point_in_time_ctr_job(spark, data_dir), encoding.POINT_IN_TIME_CTR_SQL, data_dir)


def test_equal_times_nulls_and_copies(spark):
    rnd, start = random.Random(1), datetime(2026, 1, 1, tzinfo=timezone.utc)
    rows = [(i, start + timedelta(hours=(h := rnd.randrange(12))), start + timedelta(hours=h + rnd.randrange(3)), rnd.choice([0, 1, None]),
             rnd.choice(["a", "a", "a", "A", None, "MISSING"]), rnd.choice(["x", "y"])) for i in range(120)]
    rows[5] = (*rows[5][:2], None, *rows[5][3:])
    schema = "imp_id long, ts timestamp, logged_at timestamp, click int, site string, ad string"
    found = click_history(spark.createDataFrame(rows + rows[:30], schema).repartition(4), ["site", "ad"])
    assert found.columns == ["imp_id", "click", "site_past_count", "site_past_ctr", "ad_past_count", "ad_past_ctr"]
    want = {}
    for key, shown, _, click, *values in rows:
        past = [r for r in rows if r[3] is not None and r[2] and r[2] < shown]
        want[key] = [click]
        for i, value in enumerate(values, 4):
            own = [r[3] for r in past if (r[i] or "MISSING") == (value or "MISSING")]
            rate = own or [r[3] for r in past]
            want[key] += [len(own), pytest.approx(sum(rate) / len(rate)) if rate else None]
    assert {r[0]: list(r[1:]) for r in found.collect()} == want


def test_no_task_holds_a_common_value(spark):
    rows = spark.range(40_000).selectExpr("id AS imp_id", "timestamp_seconds(id) AS ts", "timestamp_seconds(id + 5) AS logged_at", "int(id % 3 = 0) AS click", "'a' AS site")
    plan = click_history(rows, ["site"])._jdf.queryExecution().toString()
    assert "SinglePartition" not in plan
    last = click_history(rows, ["site"]).where("imp_id = 39999").first()
    assert last.site_past_count == 39_994 and last.site_past_ctr == pytest.approx(1 / 3, abs=1e-4)
