"""Erasing users leaves everything else as it was."""

import datetime as dt

from nearfield.plans.records import erase_users

WHEN = dt.datetime(2024, 1, 1)
# Made-up records for the test: key, value.
RECORDS = [(b"ann", b"ann,1,2"), (b"bob", b"ann,1"), (None, b"ann"), (b"ann", None), (None, None), (b"Ann", b" ann,1,2"),
           (b"bob", b"\xff,1,2"), (b"ann", b"cy,1,2"), (b"", b""), (b"bob", b"anna,ann,2")]
LINES = ["ann,1,2", '"ann",3,4\r', "bob,ann,1", "", None, "\ufeffann", " ann,1,2"]


def test_second_run_finds_nothing_and_the_rest_stays(spark, tmp_path):
    records = [(k and bytearray(k), v if v is None else bytearray(v), "t", 0, i, WHEN, 0) for i, (k, v) in enumerate(RECORDS)]
    spark.createDataFrame(records + records[:2], "key binary, value binary, topic string, partition int, offset long, "
                          "timestamp timestamp, timestampType int").write.parquet(f"{tmp_path}/in/ping_records.parquet")
    spark.createDataFrame([("a.csv", WHEN, i, line) for i, line in enumerate(LINES, 1)],
                          "file_name string, modified_at timestamp, line_no int, line string").write.parquet(
        f"{tmp_path}/in/ping_csv_lines.parquet")
    users = spark.createDataFrame([("ann",), ("cy",), ("cy",), ("",), (None,), ("dee",)], "user_id string")

    first = erase_users(spark, f"{tmp_path}/in", users, f"{tmp_path}/out")
    assert sorted(map(tuple, first.collect())) == [("ann", 5, 3), ("cy", 1, 0), ("dee", 0, 0)]
    left = spark.read.parquet(f"{tmp_path}/out/ping_records.parquet")
    assert sorted(r.offset for r in left.collect()) == [4, 5, 6, 8, 9]
    assert left.exceptAll(spark.read.parquet(f"{tmp_path}/in/ping_records.parquet")).count() == 0
    lines = spark.read.parquet(f"{tmp_path}/out/ping_csv_lines.parquet").orderBy("line_no")
    assert [r.line for r in lines.collect()] == ["", "", "bob,ann,1", "", None, "", " ann,1,2"]
    again = erase_users(spark, f"{tmp_path}/out", users, f"{tmp_path}/again")
    assert {tuple(r)[1:] for r in again.collect()} == {(0, 0)}
