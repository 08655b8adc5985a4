"""Column names, table schemas and the fixed labels used across the library."""

from pyspark.sql import types as T

KEY = "locality_id"
DATE = "report_date"
REGION = "region"
STATE = "state"
CASES = "cases"
DEATHS = "deaths"
RECEIVED = "received_at"

# Running totals arrive with one decimal place and may exceed 32-bit range.
CASES_TYPE = T.DecimalType(20, 1)

REPORTS_SCHEMA = T.StructType([
    T.StructField(KEY, T.LongType()),
    T.StructField(DATE, T.DateType()),
    T.StructField(REGION, T.StringType()),
    T.StructField(STATE, T.StringType()),
    T.StructField(CASES, CASES_TYPE),
    T.StructField(DEATHS, T.LongType()),
    T.StructField(RECEIVED, T.TimestampType()),
])

LOCALITIES_SCHEMA = T.StructType([
    T.StructField(KEY, T.LongType()),
    T.StructField("locality_name", T.StringType()),
    T.StructField(STATE, T.StringType()),
    T.StructField("population", T.LongType()),
])

STATE_POPULATION_SCHEMA = T.StructType([
    T.StructField(STATE, T.StringType()),
    T.StructField("population", T.LongType()),
])

REPORT_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Quality statuses of a clean panel row, tested in this order (first match wins).
OFFICIAL_CORRECTION = "official_correction"
MISSING = "missing"
CHECK_CASES = "check_cases"
NO_REPORT = "no_report"
VALID = "valid"

# Population tier labels and their lower bounds.
TIER_LARGE = "large"
TIER_MEDIUM = "medium"
TIER_SMALL = "small"
TIER_BOUNDS = (3_000_000, 10_000_000)

# A daily case count above this is routed to manual checking.
SPIKE_THRESHOLD = 50_000

# CSV exports keep timestamps to the microsecond (Spark's default stops at milliseconds).
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# CSV options that make an export read back exactly: a header, microsecond
# timestamps, and text kept with its surrounding spaces (the writer trims by default).
CSV_EXACT_OPTIONS = {
    "header": "true",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
