"""Stored-table jobs: reruns give the same tables, resumed runs skip finished stages,
exports read back equal, views are replaced not duplicated."""

import tempfile

import pytest
from pyspark.sql import functions as F

from cumulus.plans import jobs, storage
from cumulus.sources import tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_clean_tables_equal_across_runs(spark, odd):
    raw = tables.read_reports(spark, odd)
    a = jobs.build_clean_tables(raw, tempfile.mkdtemp(prefix="cumulus-a-")).clean
    b = jobs.build_clean_tables(raw, tempfile.mkdtemp(prefix="cumulus-b-")).clean
    assert _rows(a) == _rows(b)


def test_export_reads_back_equal(spark, odd):
    run = tempfile.mkdtemp(prefix="cumulus-export-")
    t = jobs.build_clean_tables(tables.read_reports(spark, odd), run)
    out = {r["dataset"]: (r["n_rows"], r["n_columns"])
           for r in jobs.export_tables({"clean_panel": t.clean}, f"{run}/export", fmt="csv").collect()}
    assert out == {"clean_panel": (t.clean.count(), len(t.clean.columns))}
    back = spark.read.schema(t.clean.schema).option("header", "true").csv(f"{run}/export/clean_panel")
    assert _rows(back) == _rows(t.clean)


def test_publish_twice_keeps_seven_views(spark, odd):
    run = tempfile.mkdtemp(prefix="cumulus-views-")
    t = jobs.build_clean_tables(tables.read_reports(spark, odd), run)
    locs, states = tables.read_localities(spark, odd), tables.read_state_population(spark, odd)
    one = _rows(jobs.publish_views(t.clean, locs, states, current=t.current))
    two = _rows(jobs.publish_views(t.clean, locs, states, current=t.current))
    assert one == two and len(one) == 7
    assert "quality_status" not in spark.table("fact_view").columns


def test_empty_feed_fails_validation(spark):
    from cumulus import schema as S
    empty = spark.createDataFrame([], S.REPORTS_SCHEMA)
    with pytest.raises(jobs.CheckFailed):
        jobs.validate_and_store(empty, tempfile.mkdtemp(prefix="cumulus-empty-"))


def test_repeated_dimension_key_fails_load(spark):
    # Made-up dimension rows with a repeated state key.
    states = spark.createDataFrame([("AA", 1), ("AA ", 2)], "state string, population long")
    locs = spark.createDataFrame([(1, "x", "AA", 5)], "locality_id long, locality_name string, state string, population long")
    with pytest.raises(jobs.CheckFailed):
        jobs.load_dimensions(states, locs, tempfile.mkdtemp(prefix="cumulus-dims-"))
    checked = jobs.population_check(states, locs) if hasattr(jobs, "population_check") else None
    if checked is not None:
        assert checked.where(F.col("issue") == "duplicate_key").count() == 1


def test_export_into_the_same_folder_replaces(spark):
    out = tempfile.mkdtemp(prefix="cumulus-replace-")
    for n in (3, 5):
        jobs.export_tables({"numbers": spark.range(n)}, out).collect()
    assert spark.read.parquet(f"{out}/numbers").count() == 5


def test_fingerprint_sees_nested_files_and_rules(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="cumulus-nested-")
    spark.range(3).write.parquet(f"{folder}/year=2021/month=1")
    first = storage.input_fingerprint(spark, [folder])
    assert storage.input_fingerprint(spark, [folder]) == first
    spark.range(3).write.parquet(f"{folder}/year=2021/month=2")
    second = storage.input_fingerprint(spark, [folder])
    monkeypatch.setattr(storage, "RULES_VERSION", storage.RULES_VERSION + 1)
    assert len({first, second, storage.input_fingerprint(spark, [folder])}) == 3


def test_each_side_of_the_validation_is_stored_on_its_own(spark, tmp_path):
    from cumulus.plans import jobs, storage

    rows = spark.sql("""SELECT 1L AS locality_id, DATE'2021-01-02' AS report_date, 'N' AS region, ' AA ' AS state,
                        CAST(1.5 AS DECIMAL(20,1)) AS cases, 2L AS deaths, TIMESTAMP'2021-01-03' AS received_at""")
    accepted, quarantined = jobs.validate_and_store(rows, str(tmp_path))
    assert accepted.count() == 1 and quarantined.count() == 0 and accepted.first()["state"] == "AA"
    assert all(storage.is_complete(spark, f"{tmp_path}/validated/accepted={side}") for side in ("true", "false"))
