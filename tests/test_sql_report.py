from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from mdflow.functions.tables import register_transforms
from mdflow.jobs import files


def test_control_totals_match_the_scan(spark, data_root):
    tables = f"{data_root}/sf0.001"
    totals = defaultdict(lambda: [0, None])
    for r in files.scan_calc_files(spark, tables).collect():
        totals[r.file_id][0] += 1
        if r.calc is not None:
            totals[r.file_id][1] = (totals[r.file_id][1] or 0) + r.calc
    assert {r.file_id: [r.recs, r.calc_total] for r in files.run_sql_report(spark, tables).collect()} == totals
    before, after = (sorted(files.run_sql_report(spark, tables, q).collect(), key=str) for q in (
        "SELECT * FROM with_calc(TABLE(SELECT * FROM calc_lines WHERE c1 > 5))", "SELECT * FROM with_calc(TABLE(calc_lines)) WHERE c1 > 5"))
    assert before == after and before and not spark.catalog.tableExists("calc_lines")


def test_transform_takes_any_subselect_with_its_columns(spark):
    register_transforms(spark)
    rows = "VALUES (1, 1.5, DATE'2024-01-01', array('x')), (1, 1.5, DATE'2024-01-01', array('x')), (2, NULL, NULL, NULL)"
    got = spark.sql(f"SELECT t.*, 'y' AS more FROM with_calc(TABLE(SELECT * FROM ({rows}) AS v(c1, c2, day, list))) t ORDER BY c1")
    assert got.columns == ["c1", "c2", "day", "list", "calc", "more"]
    assert [r.calc for r in got.collect()] == [Decimal("2.5")] * 2 + [None]
    big = "9" * 27 + "." + "9" * 10
    assert spark.sql(f"SELECT calc FROM with_calc(TABLE(SELECT CAST('{big}' AS DECIMAL(38,10)) AS c1, CAST('0.0000000001' AS DECIMAL(38,10)) AS c2))").first()[0] == 10 ** 27
    with pytest.raises(AnalysisException):
        spark.sql("SELECT * FROM with_calc(TABLE(SELECT 1 AS c1))")
