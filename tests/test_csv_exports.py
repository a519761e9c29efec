"""CSV exports: columns by name, nothing lost silently. All rows are made up for these tests."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from cadence.sources import csv_exports as ex

FAILED = (PySparkException, Py4JJavaError)


def _export(tmp_path, *lines: str) -> str:
    (tmp_path / "part.csv").write_text("\n".join(lines) + "\n")
    return str(tmp_path)


def test_columns_are_found_by_name_and_nan_is_missing(spark, tmp_path):
    path = _export(tmp_path, "price,cate,sku_id,para_3,para_2,para_1", "NaN,101,7,,2,0.5", "1.5,30,8,-1,,")
    rows = ex.read_export(spark, path, "sku_info").orderBy("sku_id").collect()
    assert [tuple(r) for r in rows] == [(7, None, 101, 0.5, 2, None), (8, 1.5, 30, None, None, -1)]


@pytest.mark.parametrize("line", ["1,5,0,x", "1,5,0,3.5.1", "1,5,0", "1,5,0,3,9", "99999999999999999999,5,0,3"])
def test_a_value_or_line_that_does_not_fit_fails(spark, tmp_path, line):
    path = _export(tmp_path, "user_id,age,sex,user_lv_cd", "2,5,0,3", line)
    with pytest.raises(FAILED):
        ex.read_export(spark, path, "user_info").collect()


def test_a_date_must_be_whole(spark, tmp_path):
    path = _export(tmp_path, "user_id,sku_id,a_date,a_num,a_type", "1,2,2017-05,1,1")
    with pytest.raises(FAILED):
        ex.read_export(spark, path, "user_action").collect()


def test_an_empty_export_reports_every_column(spark, tmp_path):
    table = ex.read_export(spark, _export(tmp_path, "user_id,age,sex,user_lv_cd"), "user_info")
    rows = ex.column_report(table, "user_info").collect()
    assert len(rows) == 4 and all(r["rows"] == 0 and r.low is None for r in rows)
