import pytest

from clickwell.plans import ingest
from clickwell.session import job_dir
from clickwell.sources import raw_log
from tests.helpers import compare_with_sql, spark_rows

CASES = [
    (ingest.read_raw_log_job, ingest.READ_RAW_LOG_SQL),
    (ingest.ingest_raw_log_job, ingest.INGEST_RAW_LOG_SQL),
    (ingest.malformed_line_report_job, ingest.MALFORMED_LINE_REPORT_SQL),
    (ingest.upsert_impressions_job, ingest.UPSERT_IMPRESSIONS_SQL),
    (ingest.refresh_category_statistics_job, ingest.REFRESH_CATEGORY_STATISTICS_SQL),
    (ingest.materialize_sample_job, ingest.MATERIALIZE_SAMPLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ingest_matches_sql(spark, job, sql, which, request):
    data_dir = request.getfixturevalue(which)
    compare_with_sql(job(spark, data_dir), sql, data_dir)


def test_rerunning_jobs_changes_nothing(spark, sf0001):
    first = sorted(spark_rows(ingest.upsert_impressions_job(spark, sf0001)), key=repr)
    second = sorted(spark_rows(ingest.upsert_impressions_job(spark, sf0001)), key=repr)
    assert first == second
    a = sorted(spark_rows(ingest.refresh_category_statistics_job(spark, sf0001)), key=repr)
    state = f"{job_dir(spark, 'refresh_category_statistics', sf0001)}/stats"
    versions = ingest._versions(spark, state)
    b = sorted(spark_rows(ingest.refresh_category_statistics_job(spark, sf0001)), key=repr)
    assert a == b and ingest._versions(spark, state) == versions


def test_edge_fields(spark):
    fields = ["1", "x", "1.5", "3000000000", " 12", "7 ", "", "-4", "+5", "١"] + ["0"] * 4
    cats = ["a", "", " ", "NULL"] + ["c"] * 22
    line = "\t".join(fields + cats) + "\r"
    short = "0\t1\t2"
    long = "\t".join(["1"] * 14 + ["z"] * 27)
    # Made-up lines for the test: bad numbers, a short line, a long line, a blank line.
    df = spark.createDataFrame([("f", 1, line), ("f", 2, short), ("f", 3, long), ("f", 4, "\r")],
                               "file_name string, line_no bigint, line string")
    rows = {r["line_no"]: r for r in raw_log.parse_lines(df, "line", ["file_name", "line_no"]).collect()}
    assert set(rows) == {1, 2, 3}
    r = rows[1]
    assert [r["click"], r["I1"], r["I2"], r["I3"], r["I4"], r["I5"], r["I6"], r["I7"], r["I8"], r["I9"]] == \
        [1, None, None, None, None, None, None, -4, 5, None]
    assert (r["C1"], r["C2"], r["C3"], r["C4"], r["C26"]) == ("a", None, " ", "NULL", "c")
    assert rows[2]["I2"] == 2 and rows[2]["I3"] is None and rows[2]["C26"] is None
    assert rows[3]["C26"] == "z"


def test_unkeyed_log_keeps_every_labelled_row(spark, odd):
    found = ingest.prepare_unkeyed_log_job(spark, odd)
    log = spark.read.parquet(f"{odd}/impression_log.parquet").select(found.columns[:-1])
    wanted = log.where("click IN (0, 1)")
    assert not found.drop("split").exceptAll(wanted).count() and found.count() == wanted.count()
    assert {r[0] for r in found.select("split").distinct().collect()} <= {"train", "val", "test"}
    assert sorted(map(str, found.collect())) == sorted(map(str, ingest.prepare_unkeyed_log_job(spark, odd).collect()))


def test_reports_tell_what_was_stored(spark, odd):
    log = spark.read.parquet(f"{odd}/impression_log.parquet")
    stored = ingest.upsert_impressions_job(spark, odd).count()
    merges = spark.read.parquet(f"{job_dir(spark, 'upsert_impressions', odd)}/merge_report").collect()
    assert sum(r.rows for r in merges) == log.count() and sum(r.new_keys for r in merges) == stored
    assert all(r.rows == r.new_keys + r.repeated for r in merges)
    for job, rows in (("ingest_raw_log", ingest.ingest_raw_log_job(spark, odd)), ("materialize_sample", ingest.materialize_sample_job(spark, odd))):
        report = spark.read.parquet(f"{job_dir(spark, job, odd)}/validation").collect()
        assert {r.rows for r in report} == {rows.count()}
        assert {r.column_name: r.null_count for r in report}["C1"] == rows.where("C1 IS NULL").count()
