"""Column expressions shared by the operators: exact rounded ratios, calendar and UTC dates."""

from cumulus.functions.exact import exact_ratio, exact_mean
from cumulus.functions.calendar import calendar_columns, iso_week_year, utc_date
