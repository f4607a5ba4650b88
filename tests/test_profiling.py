import pytest

from clickwell.operators.profiling import frequent_categories
from clickwell.plans import profiling
from tests.helpers import compare_with_sql, duck, spark_rows

CASES = [
    (profiling.table_overview_job, profiling.TABLE_OVERVIEW_SQL),
    (profiling.validate_table_job, profiling.VALIDATE_TABLE_SQL),
    (profiling.label_distribution_job, profiling.LABEL_DISTRIBUTION_SQL),
    (profiling.missing_profile_job, profiling.MISSING_PROFILE_SQL),
    (profiling.numeric_summary_job, profiling.NUMERIC_SUMMARY_SQL),
    (profiling.numeric_histogram_job, profiling.NUMERIC_HISTOGRAM_SQL),
    (profiling.categorical_cardinality_job, profiling.CATEGORICAL_CARDINALITY_SQL),
    (profiling.correlation_matrix_job, profiling.CORRELATION_MATRIX_SQL),
    (profiling.target_correlation_job, profiling.TARGET_CORRELATION_SQL),
    (profiling.top_categories_job, profiling.TOP_CATEGORIES_SQL),
    (profiling.ctr_by_hour_job, profiling.CTR_BY_HOUR_SQL),
    (profiling.ctr_by_publisher_day_job, profiling.CTR_BY_PUBLISHER_DAY_SQL),
    (profiling.profile_impressions_job, profiling.PROFILE_IMPRESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_profile_matches_sql(spark, job, sql, which, request):
    data_dir = request.getfixturevalue(which)
    compare_with_sql(job(spark, data_dir), sql, data_dir, rel=1e-7, abs_tol=1e-9)


def test_approx_cardinality_within_bound(spark, sf001):
    got = {r[0]: r[1] for r in spark_rows(profiling.approx_categorical_cardinality_job(spark, sf001))}
    exact = dict(duck(sf001).execute(profiling.CATEGORICAL_CARDINALITY_SQL).fetchall() and
                 [(r[0], r[1]) for r in duck(sf001).execute(profiling.CATEGORICAL_CARDINALITY_SQL).fetchall()])
    for c, e in exact.items():
        if e <= 1000:
            assert got[c] == e, c
        assert abs(got[c] - e) <= 0.05 * e, c


def test_approx_quantiles_rank_bound(spark, sf001):
    con = duck(sf001)
    for name, count, q25, q50, q75 in spark_rows(profiling.approx_numeric_quantiles_job(spark, sf001)):
        n = con.execute(f"SELECT count({name}) FROM impression_log").fetchone()[0]
        assert count == n
        for q, v in ((0.25, q25), (0.5, q50), (0.75, q75)):
            below, at = con.execute(
                f"SELECT count(*) FILTER (WHERE {name} < {v}), count(*) FILTER (WHERE {name} = {v}) FROM impression_log").fetchone()
            assert at > 0
            # Some rank of the value lies within 1% of the target rank.
            assert below - 0.01 * n <= q * n <= below + at + 0.01 * n


def test_frequent_categories_bounds(spark, sf001):
    con = duck(sf001)
    rows = con.execute("SELECT count(*) FROM impression_log").fetchone()[0]
    got = {(r[0], r[1]): r[2] for r in spark_rows(profiling.approx_frequent_categories_job(spark, sf001))}
    for c in [f"C{i}" for i in range(1, 27)]:
        for value, n in con.execute(f"SELECT {c}, count(*) FROM impression_log GROUP BY 1").fetchall():
            if n >= 0.01 * rows:
                assert abs(got[(c, value)] - n) <= 0.001 * rows
            if n < 0.005 * rows:
                assert (c, value) not in got


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_profile_job_writes_the_same_profiles(spark, which, request):
    from clickwell.session import job_dir
    data_dir = request.getfixturevalue(which)
    profiling.profile_impressions_job(spark, data_dir).collect()
    out = job_dir(spark, "profile_impressions", data_dir)
    compare_with_sql(spark.read.parquet(f"{out}/missing_profile"), profiling.MISSING_PROFILE_SQL, data_dir)
    compare_with_sql(spark.read.parquet(f"{out}/categorical_cardinality"), profiling.CATEGORICAL_CARDINALITY_SQL,
                     data_dir)
    compare_with_sql(spark.read.parquet(f"{out}/label_distribution"), profiling.LABEL_DISTRIBUTION_SQL, data_dir)


def test_frequent_values_survive_many_rare_ones(spark):
    value = "CASE WHEN id % 50 = 0 THEN 'hot' WHEN id % 50 = 1 THEN NULL WHEN id % 50 = 2 THEN '' WHEN id % 400 = 3 THEN 'warm' ELSE string(id) END"
    df = spark.range(0, 400_000, 1, 6).selectExpr(f"{value} AS site", "'x' AS ad")
    found = {(r.column_name, r.value): r.estimate for r in frequent_categories(df, ["site", "ad"]).collect()}
    assert set(found) == {("site", "hot"), ("site", None), ("site", ""), ("ad", "x")} and found["ad", "x"] == 400_000
    assert all(abs(found["site", v] - 8000) <= 400 for v in ("hot", None, ""))
