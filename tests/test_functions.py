import datetime as dt

import pytest
from pyspark.sql import functions as F

from signalyard.functions.dates import on_utc_day, parse_day, utc_date
from signalyard.functions.numeric import percent_half_up, ratio_half_even


def test_ratio_half_even_on_exact_halves(spark):
    cases = [(1, 32, 0.0312), (3, 32, 0.0938), (5, 32, 0.1562), (1, 4000, 0.0002), (3, 20000, 0.0002),
             (1, 3, 0.3333), (2, 3, 0.6667), (0, 5, 0.0), (5, 5, 1.0), (1, 0, None)]
    df = spark.createDataFrame([(c, n) for c, n, _ in cases], "c long, n long")
    got = [r[0] for r in df.select(ratio_half_even(F.col("c"), F.col("n"), 4)).collect()]
    assert got == [e for _, _, e in cases]


def test_percent_half_up(spark):
    df = spark.createDataFrame([(1, 8), (2, 3), (1, 0), (0, 7)], "p long, c long")
    got = [r[0] for r in df.select(percent_half_up(F.col("p"), F.col("c"))).collect()]
    assert got == [12.5, 66.67, None, 0.0]


@pytest.mark.parametrize("bad", ["2024-3-15", "2024/03/15", "15-03-2024", "", "2024-02-30", None])
def test_parse_day_rejects_malformed(bad):
    with pytest.raises((ValueError, TypeError)):
        parse_day(bad)


def test_utc_day_ignores_session_time_zone(spark):
    # Instants just either side of a UTC midnight.
    rows = [(dt.datetime(2024, 3, 14, 23, 59, 59, tzinfo=dt.timezone.utc),),
            (dt.datetime(2024, 3, 15, 0, 0, 0, tzinfo=dt.timezone.utc),),
            (dt.datetime(2024, 3, 15, 23, 59, 59, tzinfo=dt.timezone.utc),),
            (dt.datetime(2024, 3, 16, 0, 0, 0, tzinfo=dt.timezone.utc),)]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame(rows, "ts timestamp")
        dates = [r[0] for r in df.select(utc_date(F.col("ts"))).collect()]
        flags = [r[0] for r in df.select(on_utc_day(F.col("ts"), "2024-03-15")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert dates == [dt.date(2024, 3, 14), dt.date(2024, 3, 15), dt.date(2024, 3, 15), dt.date(2024, 3, 16)]
    assert flags == [False, True, True, False]


def test_conversion_rates_round_exact_halves_up(spark):
    from signalyard.functions.numeric import percent_half_up

    rows = spark.createDataFrame([(29, 800), (1, 3), (0, 5), (1, 0)], "n long, d long")
    assert [r[0] for r in rows.select(percent_half_up(F.col("n"), F.col("d"))).collect()] == [3.63, 33.33, 0.0, None]
