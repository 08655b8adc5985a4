"""Counts per report date survive a report dated in the future, any batch split and a restart."""

import datetime as dt
import tempfile

from cumulus import schema as S
from cumulus.streaming import daily_counts


def _run(spark, batches):
    """Feed the batches one by one, each to a newly started stream on the same checkpoint."""
    source, root = tempfile.mkdtemp(prefix="counts-in-"), tempfile.mkdtemp(prefix="counts-out-")
    for rows in batches:
        spark.createDataFrame(rows, S.REPORTS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(S.REPORTS_SCHEMA).parquet(source)
        for query in daily_counts.start_daily_count_stream(stream, f"{root}/tables", f"{root}/ck", trigger={"availableNow": True}):
            query.awaitTermination()
    return {r[S.DATE]: (r["n_on_time"], r["n_too_late"], r["final"]) for r in daily_counts.read_daily_counts(spark, f"{root}/tables").collect()}


def test_future_date_and_batch_split_change_nothing(spark):
    def report(day, arrived):
        values = {S.KEY: 1, S.DATE: day, S.REGION: "North", S.STATE: "AB", S.CASES: None, S.DEATHS: 1, S.RECEIVED: arrived}
        return tuple(values[f.name] for f in S.REPORTS_SCHEMA)

    future = report(dt.date(2099, 1, 1), dt.datetime(2021, 1, 5))
    on_time = [report(dt.date(2021, 1, 6), dt.datetime(2021, 1, 7, h)) for h in range(5)]
    late = [report(dt.date(2021, 1, 6), dt.datetime(2021, 3, 1))]
    expected = {dt.date(2099, 1, 1): (1, 0, False), dt.date(2021, 1, 6): (5, 1, True)}
    # Nothing has arrived after the limit yet.
    assert _run(spark, [[future, *on_time]]) == {dt.date(2099, 1, 1): (1, 0, False), dt.date(2021, 1, 6): (5, 0, False)}
    assert _run(spark, [[future], on_time, late]) == expected
    assert _run(spark, [[future, *on_time[:2]], [*late, *on_time[2:]]]) == expected
