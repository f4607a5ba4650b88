import datetime as dt

from pyspark.sql import functions as F

from clickwell.streaming import jobs as sj

SCHEMA = "imp_id bigint, ts timestamp, logged_at timestamp, click int"


def _t(h, m=0):
    return dt.datetime(2026, 11, 2, 0, 0) + dt.timedelta(hours=h, minutes=m)


def _deliver(spark, rows, landing):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_upsert_stream_resumes_without_duplicates(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    first = [(1, _t(0), _t(0, 5), 0), (2, _t(1), _t(1, 1), 1), (2, _t(1), _t(1, 1), 1)]
    _deliver(spark, first, landing)
    schema = spark.createDataFrame([], SCHEMA).schema
    sj.upsert_impressions_stream(spark, landing, schema, out)
    # A later delivery repeats key 2 days after it first arrived, plus a new key.
    _deliver(spark, [(2, _t(1), _t(1, 1), 1), (3, _t(50), _t(50, 1), None)], landing)
    sj.upsert_impressions_stream(spark, landing, schema, out)
    got = sorted(r["imp_id"] for r in sj.upsert_impressions_result(spark, out, schema).collect())
    assert got == [1, 2, 3]


def test_ctr_stream_counts_late_rows_apart(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    schema = spark.createDataFrame([], SCHEMA).schema
    _deliver(spark, [(1, _t(0, 10), _t(0, 20), 1), (2, _t(0, 30), _t(6, 59), 0)], landing)
    sj.ctr_by_hour_stream(spark, landing, schema, out)
    # Arrives 7 hours after the window ends: late. Key 1 again: counted once.
    _deliver(spark, [(3, _t(0, 40), _t(8, 0), 1), (1, _t(0, 10), _t(0, 20), 1)], landing)
    sj.ctr_by_hour_stream(spark, landing, schema, out)
    rows = sj.ctr_by_hour_result(spark, out).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["impressions"], r["clicks"], r["late"]) == (2, 1, 1)
    assert r["ctr"] == 0.5
    closed = spark.read.parquet(f"{out}/closed").select("window_start").distinct().count()
    assert closed == 1


def test_raw_log_stream_skips_redelivered_lines(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    line = "\t".join(["1"] + ["2"] * 13 + ["a"] * 26)
    rows = [("f1", 1, line), ("f1", 2, ""), ("f1", 3, line + "\r")]
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string").write.mode("append").parquet(landing)
    sj.ingest_raw_log_stream(spark, landing, out)
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string").write.mode("append").parquet(landing)
    sj.ingest_raw_log_stream(spark, landing, out)
    got = sj.ingest_raw_log_result(spark, out)
    assert sorted(r["line_no"] for r in got.collect()) == [1, 3]
    assert got.filter(F.col("C26") == "a").count() == 2
