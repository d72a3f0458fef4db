"""Lines of user files keep their numbers however many tasks read a file."""

import pytest
from nearfield.streaming import service

FILES = {
    "one.csv": "".join(f"user-{i},{i % 90},{i % 180}\n" for i in range(2000)),
    "deep/er/two words.csv": "\ufeff\nid,lat,lng\r\n\r\nü,1,2",
    "marked.csv": "\ufeffid,lat,lng\nä,1,2\n",
    "gaps.csv": "\n\n\nx,1,2\n\n\n",
    "none.csv": "",
}


@pytest.fixture
def folder(tmp_path):
    for name, text in FILES.items():
        path = tmp_path / "files" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(tmp_path / "files")


def numbered(text):
    lines = text.split("\n")
    return list(enumerate(lines[:-1] if lines[-1] == "" else lines, 1))


def test_a_streamed_file_is_split_too(spark, folder, tmp_path):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    try:
        service.start_csv_source(spark, folder, str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = spark.read.parquet(str(tmp_path / "out")).where("file_name = 'one.csv'")
    assert sorted((r.line_no, r.id) for r in got.collect()) == [(i + 1, f"user-{i}") for i in range(1, 2000)]


def test_a_micro_batch_may_take_several_files(spark, folder, tmp_path):
    """Whatever number of files a micro-batch takes, lines have the same numbers."""
    rows = {}
    for files in (1, 3):
        out, ckpt = str(tmp_path / f"out{files}"), str(tmp_path / f"ckpt{files}")
        service.start_csv_source(spark, folder, out, ckpt, files_per_trigger=files).awaitTermination()
        rows[files] = sorted(spark.read.parquet(out).drop("batch_id").collect(), key=str)
    assert rows[1] == rows[3]
    assert [r.line_no for r in rows[1] if r.file_name == "gaps.csv"] == [4]
