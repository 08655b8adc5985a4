"""Report stream tables: late reports, repeats and days replaced by later batches; no state but offsets."""

import datetime

from pyspark.sql import functions as F

from cumulus import schema as S
from cumulus.operators import merge, panel
from cumulus.streaming import reports


def _report(locality, day, cases, hour):
    from decimal import Decimal
    return (locality, datetime.date(2021, 1, day), "North", "AA", Decimal(cases), cases // 10,
            datetime.datetime(2021, 2, 1) + datetime.timedelta(hours=hour))


# Made up for the test: the second batch repeats a replaced version, restates a day and adds an early one.
BATCHES = [
    [_report(1, 5, 100, 0), _report(1, 5, 120, 1), _report(1, 9, 150, 1), _report(2, 5, 40, 1), _report(3, 2, 7, 1)],
    [_report(1, 5, 100, 0), _report(1, 5, 110, 2), _report(1, 3, 90, 2), _report(2, 8, 30, 2)],
    [_report(3, 4, 9, 3)],
]


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_batches_in_any_order_give_the_merged_panel(spark, tmp_path):
    for n, order in enumerate(([0, 1, 2], [2, 1, 0], [1, 1, 0, 2])):
        tables = reports.ReportTables(f"{tmp_path}/{n}", buckets=4, compact_every=3)
        for batch_id, k in enumerate(order):
            reports._apply_batch(tables, spark.createDataFrame(BATCHES[k], S.REPORTS_SCHEMA), batch_id)
        want = merge.current_reports(spark.createDataFrame(sum(BATCHES, []), S.REPORTS_SCHEMA))
        assert _rows(reports.read_current(spark, tables)) == _rows(want)
        assert _rows(reports.read_clean(spark, tables)) == _rows(panel.clean_panel(want))


def test_a_batch_reads_and_writes_only_days_from_its_first_on(spark, tmp_path):
    tables = reports.ReportTables(str(tmp_path), buckets=4)
    for batch_id, rows in enumerate(BATCHES[::2]):
        reports._apply_batch(tables, spark.createDataFrame(rows, S.REPORTS_SCHEMA), batch_id)
    newest = spark.read.parquet(f"{tables.panel.path}/{1:012d}_*")
    assert _rows(newest.select(S.KEY, F.dayofmonth(S.DATE)).where(F.col(S.KEY) == 3)) == [(3, 4)]
    assert newest.where(F.dayofmonth(S.DATE) < 4).isEmpty()


def test_report_stream_keeps_no_rows_in_its_state(spark, tmp_path):
    spark.createDataFrame(BATCHES[0], S.REPORTS_SCHEMA).write.parquet(f"{tmp_path}/landing/a")
    tables = reports.ReportTables(f"{tmp_path}/tables", buckets=4)
    running = reports.start_report_stream(reports.read_report_stream(spark, f"{tmp_path}/landing/*"), tables,
                                          f"{tmp_path}/checkpoints", trigger={"availableNow": True})
    for query in running:
        query.awaitTermination()
        assert all(not p["stateOperators"] for p in query.recentProgress)
    assert reports.read_current(spark, tables).count() == 4
