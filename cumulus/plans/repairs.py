"""The job that repairs quarantined records and brings them into the unified panel."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cumulus.operators import repair, united
from cumulus.plans.storage import new_run_dir, read_stage, write_stage
from cumulus.plans.versioned import VersionedTable
from cumulus.schema import REPORTS_SCHEMA


def repair_quarantine(current: DataFrame, rejected_reports: DataFrame, accepted_lines: DataFrame, rejected_lines: DataFrame,
                      unified: DataFrame, path: str) -> DataFrame:
    """Store the unified panel with all repairable records, and what stays in quarantine; returns the rows that changed.

    Under `path`, the tables `panel`, `quarantined_reports` and `quarantined_lines` replace the previous ones.  Repaired
    reports compete with each key's current report only, which has won against all other accepted ones already.
    """
    spark = current.sparkSession
    run = new_run_dir(spark, label="repair")
    checked, rewritten = repair.fill_places(rejected_reports, unified), repair.rewrite_lines(rejected_lines)
    write_stage(checked, f"{run}/reports")
    write_stage(rewritten, f"{run}/lines")
    checked, rewritten = read_stage(spark, f"{run}/reports", checked.schema), read_stage(spark, f"{run}/lines", rewritten.schema)

    columns = REPORTS_SCHEMA.fieldNames()
    filled = checked.where("accepted").select(columns)
    reports = current.select(columns).unionByName(filled)
    lines = accepted_lines.unionByName(rewritten.drop("accepted"))
    panel = VersionedTable(spark, f"{path}/panel").replace(united.unified_panel(reports, lines))

    VersionedTable(spark, f"{path}/quarantined_reports").replace(checked.where("NOT accepted").drop("accepted"))
    VersionedTable(spark, f"{path}/quarantined_lines").replace(
        rejected_lines.join(rewritten.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti"))
    keys = ["locality_id", "report_date"]
    return repair.changed_rows(unified, panel, filled.select(keys).unionByName(rewritten.select(keys)))
