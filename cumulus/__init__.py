"""cumulus: Spark DataFrame jobs for panels of cumulative daily counters.

Many entities (localities) each report running totals (cases, deaths) per day.
The library audits the raw feed, merges restatements, turns running totals into
daily values while flagging retroactive corrections, and computes trends,
per-capita rates, rankings and serving datasets.  Every operator is a plain
DataFrame function built on Spark's own operators, so Catalyst plans it.
"""

__all__ = ["schema"]
