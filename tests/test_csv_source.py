"""CSV exports of the feed load back typed; strict loads stop on bad rows."""

import tempfile

import pytest

from cumulus import schema as S
from cumulus.sources import tables


def test_csv_round_trip(spark, odd):
    raw = tables.read_reports(spark, odd).where("report_date IS NOT NULL AND region IS NOT NULL "
                                                "AND cases IS NOT NULL AND deaths IS NOT NULL "
                                                "AND state <> ''")
    out = tempfile.mkdtemp(prefix="cumulus-csv-") + "/feed"
    raw.write.options(**S.CSV_EXACT_OPTIONS).csv(out)
    back = tables.read_reports_csv(spark, out)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, raw.collect()))


def test_strict_load_rejects_missing_values(spark, tmp_path):
    path = tmp_path / "feed.csv"
    # Made-up rows for the test; the second one lacks its region.
    path.write_text("locality_id,report_date,region,state,cases,deaths,received_at\n"
                    "1,2021-01-01,North,AA,12.0,1,2021-01-02T08:00:00Z\n"
                    "2,2021-01-01,,AA,3.0,0,2021-01-02T08:00:00Z\n")
    with pytest.raises(ValueError):
        tables.read_reports_csv(spark, str(path))
    loose = tables.read_reports_csv(spark, str(path), strict=False)
    assert loose.count() == 2
