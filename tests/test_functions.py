"""Column rules on hand-worked values."""

import pytest
from pyspark.sql import functions as F

from tests.tables import ts
from wardline.functions.clinical import (fahrenheit_to_celsius, is_decimal_text, leading_score, normalize_fraction,
                                         pounds_to_kg, recover_number_from_comment, round_half_away)
from wardline.functions.time import local_to_utc, local_to_utc_columns


def _eval(spark, values, ddl, fn):
    df = spark.createDataFrame([(v,) for v in values], f"v {ddl}")
    return [r[0] for r in df.select(fn(F.col("v")).alias("r")).collect()]


UTC_CASES = [
    ("2024-01-15 12:00:00", "2024-01-15 17:00:00"),   # winter: UTC-5
    ("2024-07-01 12:00:00", "2024-07-01 16:00:00"),   # summer: UTC-4
    ("2024-03-10 02:30:00", "2024-03-10 07:00:00"),   # skipped hour: the instant the gap ends
    ("2024-11-03 01:30:00", None),                    # repeated hour: ambiguous
    ("2150-07-01 12:00:00", "2150-07-01 17:00:00"),   # no daylight saving after 2037
    ("2037-07-01 12:00:00", "2037-07-01 16:00:00"),
    ("2024-11-03 00:59:59.123456", "2024-11-03 04:59:59.123456"),
    ("2024-11-03 02:00:00", "2024-11-03 07:00:00"),
    ("2024-03-10 03:00:00", "2024-03-10 07:00:00"),
]


@pytest.mark.parametrize("convert", [local_to_utc, local_to_utc_columns])
def test_local_to_utc_before_2007_rule_change(spark, convert):
    # 2004: daylight saving from the first Sunday of April to the last Sunday of October
    rows = [(ts("2004-03-28 23:57:00"),), (ts("2004-04-04 02:30:00"),), (ts("2004-10-31 01:30:00"),),
            (ts("2004-07-01 12:00:00"),)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    got = [r[0] for r in df.select(F.date_format(convert("t"), "yyyy-MM-dd HH:mm")).collect()]
    assert got == ["2004-03-29 04:57", "2004-04-04 07:00", None, "2004-07-01 16:00"]


@pytest.mark.parametrize("convert", [local_to_utc, local_to_utc_columns])
def test_local_to_utc(spark, convert):
    rows = [(ts(a),) for a, _ in UTC_CASES] + [(None,)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = [r[0] for r in df.select(F.date_format(convert("t"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).collect()]
    want = [None if b is None else ts(b).strftime("%Y-%m-%d %H:%M:%S.%f") for _, b in UTC_CASES] + [None]
    assert got == want


def test_utc_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(ts("2024-07-01 12:00:00"),)], "t timestamp_ntz")
    micros = []
    for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        micros.append(df.select(F.unix_micros(local_to_utc("t"))).first()[0])
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert len(set(micros)) == 1


COMMENTS = [
    ("UNABLE TO REPORT.", None),
    ("NOT DONE.", None),
    ("GREATER THAN 300.  LOW RISK <1.0, AVERAGE RISK 1.0-3.0, HIGH RISK >3.0 (BUT <10).", 300.0),
    ("LESS THAN 0.01.  CTROPNT > 0.10 NG/ML SUGGESTS ACUTE MI.", 0.01),
    ("<0.01.  CTROPNT > 0.10 NG/ML SUGGESTS ACUTE MI.", 0.01),
    ("<5.", 5.0),
    ("<0.2.", 0.2),
    ("ND .  Not Done, WBC <=0.1.", None),
    ("UNABLE TO REPORT. PTT < 20.", 20.0),
    ("UNABLE TO PERFORM, PTT > 150.", 150.0),
    ("-3.5 below range", 3.5),
    ("no digits here", None),
    (None, None),
]


def test_recover_number_from_comment(spark):
    got = _eval(spark, [c for c, _ in COMMENTS], "string", recover_number_from_comment)
    assert got == [w for _, w in COMMENTS]


def test_unit_rules(spark):
    assert _eval(spark, [98.6, 212.0, None], "double", fahrenheit_to_celsius) == [37.0, 100.0, None]
    assert _eval(spark, [220.5], "double", pounds_to_kg) == [100.0]
    # 1.035 is stored just below the half; 2.675 * 100 is exactly 267.5 in binary.
    assert _eval(spark, [1.035, 0.15, -0.15, 2.675], "double", lambda c: round_half_away(c, 2)) == [
        1.03, 0.15, -0.15, 2.68]
    assert _eval(spark, [0.15, -0.15, 36.45], "double", lambda c: round_half_away(c, 1)) == [0.2, -0.2, 36.5]


def test_normalize_fraction(spark):
    values = [0.2, 0.21, 1.0, 10.0, 20.0, 100.0, 101.0, None]
    assert _eval(spark, values, "double", normalize_fraction) == [None, 0.21, 1.0, None, 0.2, 1.0, None, None]


def test_leading_score(spark):
    values = ["+1 Restless", " 0  Alert and calm", "-5 Unarousable", "Unable to assess", None]
    assert _eval(spark, values, "string", leading_score) == [1.0, 0.0, -5.0, None, None]


def test_decimal_text(spark):
    yes = ["12", " 1.5 ", "-3", "1e5", ".5", "5.", "+2.0E-3"]
    no = ["", "   ", "1.2.3", "ERROR", "<5", "5 mg", "1,5"]
    assert _eval(spark, yes + no, "string", is_decimal_text) == [True] * len(yes) + [False] * len(no)


def test_utc_rule_agrees_with_zone_database(spark):
    import random
    from datetime import datetime, timedelta, timezone
    from zoneinfo import ZoneInfo

    zone = ZoneInfo("America/New_York")
    rnd = random.Random(7)
    cases = []
    for _ in range(3000):
        t = datetime(1987, 1, 1) + timedelta(seconds=rnd.randrange(int(240 * 365.25 * 86400)),
                                             microseconds=rnd.randrange(10**6))
        if t.year <= 2037:
            a = t.replace(tzinfo=zone, fold=0).astimezone(timezone.utc)
            b = t.replace(tzinfo=zone, fold=1).astimezone(timezone.utc)
            back = a.astimezone(zone).replace(tzinfo=None)
            if a != b or back != t:  # repeated or skipped hour: covered by the hand cases
                continue
            want = a.replace(tzinfo=None)
        else:
            want = t + timedelta(hours=5)
        cases.append((t, want))
    df = spark.createDataFrame([(t,) for t, _ in cases], "t timestamp_ntz")
    got = [r[0] for r in df.select(F.unix_micros(local_to_utc("t"))).collect()]
    epoch = datetime(1970, 1, 1)
    want = [(w - epoch) // timedelta(microseconds=1) for _, w in cases]
    assert got == want
