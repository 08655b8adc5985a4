"""Tables that last across sessions: deliveries, CSV loads, published datasets."""

import pytest
from pyspark.sql import functions as F

from cumulus.operators import merge
from cumulus.plans import deliveries, jobs, queries, serving
from cumulus.plans.versioned import VersionedTable, lasting_path
from cumulus.sources.panel_csv import CSV_OPTIONS, PANEL_SCHEMA


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_deliveries_build_the_current_table(spark, odd, tmp_path):
    accepted = queries._accepted(spark, odd)
    deliveries.split_deliveries(accepted).write.partitionBy("delivery").parquet(f"{tmp_path}/staged")
    staged = spark.read.parquet(f"{tmp_path}/staged")
    months = sorted(r[0] for r in staged.select("delivery").distinct().collect())
    table = deliveries.CurrentTable(spark, f"{tmp_path}/table")
    # A run that stops after a few deliveries, and one that left a delivery without its marker.
    deliveries.merge_deliveries(table, staged.where(F.col("delivery") <= months[3]))
    table.merge(staged.where(F.col("delivery") == months[4]), months[4])
    log = deliveries.merge_deliveries(deliveries.CurrentTable(spark, f"{tmp_path}/table"), staged).orderBy("delivery").collect()
    want = merge.current_reports(accepted).drop("n_versions")
    assert _rows(table.read().select(*want.columns)) == _rows(want)
    assert sum(r.n_accepted for r in log) == accepted.count()
    assert [r.n_keys for r in log] == [sum(x.n_inserted for x in log[:i + 1]) for i in range(len(log))]
    assert log[-1].n_keys == want.count() and any(r.n_changed for r in log)
    assert _rows(deliveries.merge_deliveries(table, staged)) == _rows(spark.createDataFrame(log))


def test_a_delivery_meets_only_the_days_it_reports_on(spark, tmp_path):
    # Made-up reports: a month of two days, then a late restatement of the second.
    staged = spark.sql("""SELECT * FROM VALUES (202101, 1L, DATE'2021-01-02', 5), (202101, 1L, DATE'2021-01-03', 6),
                          (202102, 1L, DATE'2021-01-03', 7) AS t(delivery, locality_id, report_date, n)""").selectExpr(
        "delivery", "locality_id", "report_date", "'R' AS region", "'S' AS state", "CAST(n AS DECIMAL(20,1)) AS cases",
        "0L AS deaths", "TIMESTAMP'2021-02-01' AS received_at", "1L AS n")
    table = deliveries.CurrentTable(spark, f"{tmp_path}/table")
    deliveries.merge_deliveries(table, staged.where("delivery = 202101"))
    late = staged.where("delivery = 202102")
    assert [r.report_date.day for r in table.held(late, 202102).collect()] == [3]
    table.merge(late, 202102)
    assert sorted((r.report_date.day, int(r.cases)) for r in table.read().collect()) == [(2, 5), (3, 7)]


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    # Made-up rows with awkward text.
    rows = spark.sql("""SELECT 1L AS locality_id, DATE'2021-01-02' AS report_date, 'a "b", c\\nd' AS region, ' é ' AS state,
                        CAST(1.5 AS DECIMAL(20,1)) AS cases, 2L AS deaths""")
    files, columns = f"{tmp_path}/in put", rows.columns
    for i in range(3):
        rows.select(*columns[i:], *columns[:i]).write.options(**CSV_OPTIONS, quoteAll="true").csv(f"{files}/{i}")
    table = VersionedTable(spark, f"{tmp_path}/table")
    assert _rows(jobs.load_panel_csv(files, table)) == _rows(rows) * 3
    assert table.read().dtypes == [(f.name, f.dataType.simpleString()) for f in PANEL_SCHEMA]
    rows.drop("deaths").write.options(**CSV_OPTIONS).csv(f"{tmp_path}/lacking")
    with pytest.raises(ValueError, match="deaths"):
        jobs.load_panel_csv(f"{tmp_path}/lacking", table)
    for i, (column, text) in enumerate([("cases", "1.25"), ("deaths", "1.5"), ("report_date", "2021"), ("state", None)]):
        rows.withColumn(column, F.lit(text).cast("string")).write.options(**CSV_OPTIONS).csv(f"{tmp_path}/unfit{i}")
        with pytest.raises(jobs.CheckFailed):
            jobs.load_panel_csv(f"{tmp_path}/unfit{i}", table)
    assert table.read().count() == 3


def test_published_views_equal_the_datasets(spark, odd, tmp_path):
    clean, places, states = queries._clean(spark, odd), queries._localities(spark, odd), queries._state_population(spark, odd)
    serving.publish(str(tmp_path), clean, places, states)
    views = serving.attach(spark.newSession(), str(tmp_path))
    datasets = {**jobs.serving_datasets(clean, places, states), "daily_deltas": queries.daily_deltas(spark, odd)}
    assert set(views) == set(datasets)
    for name, rows in datasets.items():
        assert views[name].dtypes == rows.dtypes, name
        assert _rows(views[name]) == _rows(rows), name


def test_open_views_follow_the_stored_panel(spark, odd, tmp_path):
    serving.publish(str(tmp_path), queries._clean(spark, odd), queries._localities(spark, odd), queries._state_population(spark, odd))
    spark.sql("CREATE DATABASE dashboards")
    publisher, reader = spark.newSession(), spark.newSession()
    publisher.sql("USE dashboards")
    serving.attach(publisher, str(tmp_path), lasting=True)
    serving.attach(publisher, str(tmp_path))
    # The reader has called nothing; it knows the views from the catalog.
    before = reader.table("dashboards.daily_deltas").count()
    serving.follow(str(tmp_path), queries._clean(spark, odd).limit(5))
    assert before > 5 == reader.table("dashboards.daily_deltas").count() == publisher.table("daily_deltas").count()
    described = serving.describe({"daily_deltas": publisher.table("daily_deltas")}).where("column_name = 'cases'").first()
    assert tuple(described) == ("daily_deltas", "cases", "decimal(20,1)", 5, 0)
    # A write that stops before it is named complete changes nothing.
    queries._clean(spark, odd).limit(9).write.parquet(f"{tmp_path}/clean_panel/rows/table_version=3")
    assert reader.table("dashboards.daily_deltas").count() == 5


def test_a_new_build_reaches_published_views(spark, odd, monkeypatch):
    queries.serving_catalog(spark, odd)
    views = serving.attach(spark.newSession(), lasting_path(spark, odd, "serving"))
    session = views["fact_view"].sparkSession
    n_rows = session.table("daily_deltas").count()
    build = jobs.build_clean_tables
    monkeypatch.setattr(jobs, "build_clean_tables", lambda raw, run: build(raw.where("locality_id % 2 = 0"), run))
    built = queries.build_clean_panel(spark, odd).count()
    assert 0 < built < n_rows and session.table("daily_deltas").count() == built
    monkeypatch.undo()
    queries.build_clean_panel(spark, odd)
    assert session.table("daily_deltas").count() == n_rows


def _waves_by_hand(days):
    """Waves of one region from its daily sums, by plain loops."""
    total = [sum(days[i - 6:i + 1]) if i >= 6 else None for i in range(len(days))]
    rising = [i >= 13 and total[i] > total[i - 7] for i in range(len(days))]
    found, i = [], 0
    while i < len(days):
        j = i
        while j < len(days) and rising[j]:
            j += 1
        if j - i >= 21 and max(total[i:j]) >= 2 * total[i - 1]:
            found.append((i, j - 1, j - i, sum(days[i:j])))
        i = max(j, i + 1)
    return found
