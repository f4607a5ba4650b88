
import pytest

from clickwell.sources.keyed import add_delivery, keyed_table, new_rows
from clickwell.sources import raw_log
from clickwell.sources.tables import stored_or_build, write_parquet


def test_read_tsv_matches_line_parser(spark, tmp_path):
    good = "\t".join(["0"] + [str(i) for i in range(13)] + [f"c{i}" for i in range(26)])
    # Made-up delivery for the test: a good line, a short line, a bad integer and a blank line.
    lines = [good, "1\t2", "x\t" + "\t".join(["1"] * 13), ""]
    path = tmp_path / "day.tsv"
    path.write_text("\n".join(lines) + "\n")
    got = raw_log.read_tsv(spark, str(path)).drop("file_name").collect()
    df = spark.createDataFrame([(i + 1, ln) for i, ln in enumerate(lines)], "line_no bigint, line string")
    want = raw_log.parse_lines(df).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)
    assert len(got) == 3


def test_parquet_modes_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    path = str(tmp_path / "t")
    write_parquet(df, path)
    write_parquet(df, path, "append")
    assert spark.read.parquet(path).count() == 4
    write_parquet(df, path, "ignore")
    assert spark.read.parquet(path).count() == 4
    with pytest.raises(Exception):
        write_parquet(df, path, "error")
    write_parquet(df, path, "overwrite")
    assert sorted(map(tuple, spark.read.parquet(path).collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    with pytest.raises(ValueError):
        write_parquet(df, path, "upsert")


def test_stored_table_is_reused(spark, tmp_path):
    path = str(tmp_path / "s")
    calls = []

    def build():
        calls.append(1)
        return spark.createDataFrame([(1,)], "x int")

    stored_or_build(spark, path, build)
    stored_or_build(spark, path, build)
    assert len(calls) == 1


def test_deliveries_meet_stored_keys_in_their_buckets(spark, tmp_path):
    store = str(tmp_path / "store")
    day = lambda first, last: spark.range(first, last).selectExpr("id", "id % 7 AS x", "'a' AS `odd name`")
    assert add_delivery(day(0, 5000).union(day(0, 10)), store, ["id"], "day", "2026-11-02").count() == 5000
    assert add_delivery(day(4000, 6000), store, ["id"], "day", "2026-11-03").count() == 1000
    assert add_delivery(day(4000, 6000), store, ["id"], "day", "2026-11-03").count() == 1000
    assert add_delivery(day(0, 6000), store, ["id"], "day", "2026-11-04").count() == 0
    assert spark.read.parquet(store).select("id").distinct().count() == spark.read.parquet(store).count() == 6000
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")  # a later session with other settings
    try:
        batch = day(5000, 7000)
        table = keyed_table(spark, store, batch, ["id"], "day", "string")
        new = new_rows(batch, *table, ["id"], "day <> 'x'")
        assert table[1] == int(partitions) and new.count() == 1000
        plan = new._jdf.queryExecution().executedPlan().toString()
        assert plan.split("Initial Plan")[-1].count("Exchange") == 1, plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
