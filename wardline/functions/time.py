"""Time-zone normalisation of source wall-clock times.

Source times are zone-less US/Eastern wall-clock values. Output ``*_dttm``
columns are UTC instants (``TIMESTAMP``). The conversion follows the rules the
standard tables are defined with:

* US daylight saving (since 2007 the second Sunday of March 02:00 to the first
  Sunday of November 02:00 local; 1987-2006 the first Sunday of April to the
  last Sunday of October) applies through ``last_dst_year`` (2037, where the
  zone tables the format was first produced with end); later years use a
  fixed UTC-5.
* A wall time inside the skipped spring hour maps to the instant the gap ends
  (03:00 EDT, i.e. 07:00 UTC).
* A wall time inside the repeated autumn hour is ambiguous and maps to null.

Everything is a built-in column expression (no Python per row), and the
result does not depend on the session time zone: the instant is assembled with
an explicit fixed offset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_LAST_DST_YEAR = 2037
# US daylight-saving dates: from this year the second Sunday of March to the
# first Sunday of November; from 1987 to the year before, the first Sunday of
# April to the last Sunday of October (earlier years are given the latter).
RULE_CHANGE_YEAR = 2007


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_to_utc_sql(t: str, last_dst_year: int = DEFAULT_LAST_DST_YEAR) -> str:
    """The conversion as a SQL expression over the column expression ``t``."""
    start = (f"CASE WHEN year({t}) >= {RULE_CHANGE_YEAR} THEN next_day(make_date(year({t}), 3, 7), 'Sun') "
             f"ELSE next_day(make_date(year({t}), 3, 31), 'Sun') END")
    end = (f"CASE WHEN year({t}) >= {RULE_CHANGE_YEAR} THEN next_day(make_date(year({t}), 10, 31), 'Sun') "
           f"ELSE next_day(make_date(year({t}), 10, 24), 'Sun') END")
    has_dst = f"year({t}) <= {int(last_dst_year)}"
    day = f"to_date({t})"
    summer = (f"({has_dst} AND ({day} > {start} OR ({day} = {start} AND hour({t}) >= 3)) "
              f"AND ({day} < {end} OR ({day} = {end} AND hour({t}) < 1)))")
    return (f"CASE WHEN {t} IS NULL THEN CAST(NULL AS TIMESTAMP) "
            f"WHEN {has_dst} AND {day} = {end} AND hour({t}) = 1 THEN CAST(NULL AS TIMESTAMP) "
            f"WHEN {has_dst} AND {day} = {start} AND hour({t}) = 2 THEN "
            f"make_timestamp_ltz(year({start}), month({start}), day({start}), 3, 0, CAST(0 AS DECIMAL(8,6)), '-04:00') "
            f"ELSE make_timestamp_ltz(year({t}), month({t}), day({t}), hour({t}), minute({t}), "
            f"date_part('SECOND', {t}), CASE WHEN {summer} THEN '-04:00' ELSE '-05:00' END) END")


def local_to_utc(ts: Column | str, last_dst_year: int = DEFAULT_LAST_DST_YEAR) -> Column:
    """US/Eastern wall time (``TIMESTAMP_NTZ``) -> UTC instant (``TIMESTAMP``).

    Given a column name the rule is one SQL expression (cheap to build);
    given a computed column it is assembled from column functions.
    """
    if isinstance(ts, str):
        return F.expr(local_to_utc_sql(f"`{ts}`", last_dst_year))
    return local_to_utc_columns(ts, last_dst_year)


def local_to_utc_columns(ts: Column | str, last_dst_year: int = DEFAULT_LAST_DST_YEAR) -> Column:
    """:func:`local_to_utc` built from column functions."""
    t = _col(ts)
    year = F.year(t)
    day = F.to_date(t)
    hour = F.hour(t)
    # From 2007: second Sunday of March to first Sunday of November; before:
    # first Sunday of April to last Sunday of October.
    new_rule = year >= F.lit(RULE_CHANGE_YEAR)
    dst_start = F.when(new_rule, F.next_day(F.make_date(year, F.lit(3), F.lit(7)), "Sun")) \
        .otherwise(F.next_day(F.make_date(year, F.lit(3), F.lit(31)), "Sun"))
    dst_end = F.when(new_rule, F.next_day(F.make_date(year, F.lit(10), F.lit(31)), "Sun")) \
        .otherwise(F.next_day(F.make_date(year, F.lit(10), F.lit(24)), "Sun"))
    has_dst = year <= F.lit(last_dst_year)
    in_gap = has_dst & (day == dst_start) & (hour == 2)
    in_repeat = has_dst & (day == dst_end) & (hour == 1)
    in_summer = has_dst & (
        (day > dst_start) | ((day == dst_start) & (hour >= 3))
    ) & ((day < dst_end) | ((day == dst_end) & (hour < 1)))
    seconds = F.date_part(F.lit("SECOND"), t)
    offset = F.when(in_summer, F.lit("-04:00")).otherwise(F.lit("-05:00"))
    regular = F.make_timestamp_ltz(F.year(t), F.month(t), F.dayofmonth(t), hour, F.minute(t), seconds, offset)
    gap_end = F.make_timestamp_ltz(
        F.year(dst_start), F.month(dst_start), F.dayofmonth(dst_start), F.lit(3), F.lit(0),
        F.lit(0).cast("decimal(8,6)"), F.lit("-04:00"))
    return (
        F.when(t.isNull() | in_repeat, F.lit(None).cast("timestamp"))
        .when(in_gap, gap_end)
        .otherwise(regular)
    )
