"""Plan shapes: built-in expressions only, two exchanges for the clean panel,
global windows only over reduced series, pruned scans."""

import re

from cumulus.operators import merge, panel, trends, validation
from cumulus.sources import tables


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_panel_has_two_exchanges_and_no_python(spark, sf001):
    raw = tables.read_reports(spark, sf001)
    clean = panel.clean_panel(merge.current_reports(validation.accepted_reports(raw)))
    plan = physical(clean)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # The locality partitioning and its sort serve the merge and the daily values; no other exchange moves the reports.
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert len(re.findall(r"\bSort \[", plan)) == 1
    assert "Exchange SinglePartition" not in plan


def test_national_window_sees_reduced_series(spark, sf001):
    raw = tables.read_reports(spark, sf001)
    clean = panel.clean_panel(merge.current_reports(validation.accepted_reports(raw)))
    plan = physical(trends.national_daily_view(clean))
    single = plan.index("Exchange SinglePartition")
    below = plan[single:]
    # Below the single-partition exchange sits the per-day aggregate, not the raw panel.
    assert re.search(r"HashAggregate\(keys=\[report_date", below)


def test_scan_reads_only_needed_columns(spark, sf001):
    raw = tables.read_reports(spark, sf001)
    plan = physical(raw.where("report_date = DATE'2021-01-01'").select("locality_id", "cases"))
    assert "PushedFilters: [IsNotNull(report_date), EqualTo(report_date,2021-01-01)]" in plan
    m = re.search(r"ReadSchema: struct<([^>]*)>", plan)
    assert m and "deaths" not in m.group(1) and "received_at" not in m.group(1)


def test_delay_quantiles_combine_map_side(spark, sf001):
    from cumulus.operators import audits

    plan = physical(audits.locality_delay_quantiles(tables.read_reports(spark, sf001)))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # The quantile sketch is merged partially before the one shuffle by locality.
    assert len(re.findall(r"Exchange hashpartitioning\(locality_id", plan)) == 1
    assert len(re.findall(r"ObjectHashAggregate", plan)) == 2


def test_partitions_by_locality_do_not_grow_with_the_table(spark):
    from cumulus.operators import spread

    assert [spread.task_count(n, cores=8) for n in (0, 9_999, 50_000, 4_000_000, 80_000_000)] == [1, 1, 5, 8, 160]
    rows = spark.range(100).withColumnRenamed("id", "locality_id")
    assert spread.by_key(rows, 20 * spread.TASK_ROWS).rdd.getNumPartitions() == 20


def test_stored_deltas_are_read_without_an_exchange(spark, sf001):
    from cumulus.plans import queries

    assert "Exchange" not in physical(queries.daily_deltas(spark, sf001))


def test_first_lines_are_found_without_sorting(spark):
    from cumulus.sources.panel_csv import first_lines

    lines = spark.createDataFrame([("x", "a", 0, 7), ("head", "a", 0, 5), ("y", "a", 9, 1), ("other", "b", 0, 8)],
                                  "value string, file string, block long, at long")
    assert sorted(map(tuple, first_lines(lines).collect())) == [("a", "head"), ("b", "other")]
    assert "Sort" not in physical(first_lines(lines))


def test_published_deltas_are_read_as_stored(spark, sf001, tmp_path):
    from cumulus.plans import queries, serving

    serving.publish(str(tmp_path), queries._clean(spark, sf001), queries._localities(spark, sf001), queries._state_population(spark, sf001))
    assert "Window" not in physical(serving.attach(spark.newSession(), str(tmp_path))["daily_deltas"])


def test_merge_groups_reports_by_locality_only(spark, sf001):
    merged = merge.current_reports(validation.accepted_reports(tables.read_reports(spark, sf001)))
    groups = re.findall(r"Window \[.*?\], \[(.*?)\], \[", physical(merged))
    assert groups and all(re.fullmatch(r"locality_id#\d+L?", g) for g in groups)


def test_state_sums_do_not_sort_the_panel(spark, sf001):
    plan = physical(panel.state_daily_panel(panel.clean_panel(tables.read_reports(spark, sf001))))
    # The aggregate nearest to the panel's rows stands last in the plan.
    assert re.findall(r"(\w+Aggregate)\(", plan)[-1] == "HashAggregate"
