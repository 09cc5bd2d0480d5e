"""CSV files keep every value and are split between tasks where they can be; all rows are made up."""

import pytest

from tapledger.sources import csv_io


def test_values_survive_with_and_without_line_breaks(spark, tmp_path):
    plain = [(1, "a, \"b\" "), (2, ""), (3, None), (4, " é")]
    for name, rows in (("plain", plain), ("broken", plain + [(5, "two\nlines"), (6, "\r")])):
        df = spark.createDataFrame(rows, "id long, text string").coalesce(1)
        back = csv_io.export_result_csv(spark, df, str(tmp_path / name))
        assert sorted((r.id, r.text) for r in back.collect()) == rows


def test_a_large_file_is_read_by_several_tasks(spark, tmp_path):
    df = spark.range(200_000).selectExpr("id", "repeat('x', 20) text").coalesce(1)
    assert not csv_io.write_csv(df, str(tmp_path / "t"))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
        back = csv_io.read_csv(spark, str(tmp_path / "t"), df.schema)
        assert back.rdd.getNumPartitions() > 3 and back.count() == 200_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_unexpected_line_breaks_fail(spark, tmp_path):
    df = spark.createDataFrame([(1, "two\nlines")], "id long, text string")
    assert csv_io.write_csv(df, str(tmp_path / "t"))
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ|malformed"):
        csv_io.read_csv(spark, str(tmp_path / "t"), df.schema).collect()
