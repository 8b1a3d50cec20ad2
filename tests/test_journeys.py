"""Shared credit for sales and monthly cohorts, worked out by hand."""

import datetime as dt
from collections import defaultdict

import pytest

from signalyard.operators import journeys
from signalyard.operators.journeys import cohort_revenue, multi_touch_attribution, running_totals

from test_marketing import CLICKS_DDL, PURCHASES_DDL

SALE_AT = dt.datetime(2024, 3, 31, 12, tzinfo=dt.timezone.utc)
DAYS_30 = dt.timedelta(days=30)
TICK = dt.timedelta(microseconds=1)


def click(name, channel, user, at, arrived=SALE_AT):
    return (name, "k", channel, user, at, arrived)


def tables(spark, clicks, purchases):
    return spark.createDataFrame(clicks, CLICKS_DDL), spark.createDataFrame(purchases, PURCHASES_DDL)


def test_window_ends_and_shares(spark):
    clicks = [
        click("a", "Google", "u", SALE_AT - DAYS_30),  # just inside
        click("b", "Email", "u", SALE_AT - DAYS_30 - TICK),  # just outside
        click("c", None, "u", SALE_AT),
        click("d", "Google", "u", SALE_AT - TICK),
        click("d", "Google", "u", SALE_AT - TICK, SALE_AT + DAYS_30),  # delivered again
        click("e", "Google", "u", SALE_AT + TICK),
        click("f", "TikTok", "other", SALE_AT),
        click("g", "Google", None, SALE_AT),
        click("h", "Google", "u", None),
    ]
    purchases = [("p", "d", 9.0, SALE_AT, SALE_AT), ("p", "d", 9.0, SALE_AT, SALE_AT + DAYS_30), ("q", "f", None, SALE_AT, SALE_AT),
                 ("r", "f", 5.0, SALE_AT - TICK, SALE_AT), ("s", "g", 1.0, SALE_AT, SALE_AT), ("t", None, 1.0, SALE_AT, SALE_AT)]
    got = {r.channel: (r.credited_sales, r.credited_revenue) for r in multi_touch_attribution(*tables(spark, clicks, purchases)).collect()}
    assert got == {"Google": pytest.approx((2 / 3, 6.0)), None: pytest.approx((1 / 3, 3.0)), "TikTok": (1.0, 0.0)}


def test_sale_goes_to_every_visitor_of_its_click(spark):
    clicks = [click("a", "Google", "u", SALE_AT), click("a", "Google", "v", SALE_AT), click("b", "", "v", SALE_AT)]
    got = {r.channel: r.credited_sales for r in multi_touch_attribution(*tables(spark, clicks, [("p", "a", 1.0, SALE_AT, SALE_AT)])).collect()}
    assert got == {"Google": 1.5, "": 0.5}


def test_sales_of_one_moment_share_their_clicks(spark):
    clicks = [click("a", "Google", "u", SALE_AT), click("b", "Email", "u", SALE_AT - TICK), click("c", "Email", "v", SALE_AT)]
    purchases = [("p", "a", 1.0, SALE_AT, SALE_AT), ("q", "b", 3.0, SALE_AT, SALE_AT), ("r", "b", None, SALE_AT, SALE_AT),
                 ("s", "b", 8.0, SALE_AT - TICK, SALE_AT), ("t", "c", 5.0, SALE_AT, SALE_AT)]
    got = {r.channel: (r.credited_sales, r.credited_revenue) for r in multi_touch_attribution(*tables(spark, clicks, purchases)).collect()}
    assert got == {"Google": (1.5, 2.0), "Email": (3.5, 15.0)}


@pytest.mark.parametrize("hours", [0, 1, 720])
def test_buyer_with_many_sales_in_a_short_time(spark, hours):
    minutes = [dt.timedelta(minutes=m) for m in range(0, 200, 5)]
    clicks = [click(f"c{i}", ("Google", "Email", None)[i % 3], "u", SALE_AT + at) for i, at in enumerate(minutes)]
    clicks += [click("old", "Email", "u", SALE_AT - DAYS_30), click("nodate", "Email", "u", None)]
    sales = [(f"p{i}", f"c{i}", None if i == 7 else float(i), SALE_AT + at + TICK * (i % 2)) for i, at in enumerate(minutes)]
    expected = defaultdict(lambda: [0.0, 0.0])
    for _, _, revenue, sold in sales:
        near = [c[2] for c in clicks if c[4] and sold - dt.timedelta(hours=hours) <= c[4] <= sold]
        for channel in near:
            expected[channel][0] += 1 / len(near)
            expected[channel][1] += (revenue or 0.0) / len(near)
    purchases = [(*sale, SALE_AT) for sale in sales] * 2 + [("undated", "c1", 1.0, None, SALE_AT)]
    got = multi_touch_attribution(*tables(spark, clicks, purchases), hours).collect()
    assert {r.channel: [r.credited_sales, r.credited_revenue] for r in got} == {c: pytest.approx(v) for c, v in expected.items()}


def test_only_sales_beyond_a_few_need_running_totals(spark, monkeypatch):
    sizes = []

    def noted(points, *args):
        sizes.append(points.count())
        return running_totals(points, *args)

    monkeypatch.setattr(journeys, "running_totals", noted)
    few = journeys.MOST_COMPARED
    clicks = [click(f"c{i}", "Google", "u", SALE_AT + TICK * i) for i in range(few + 1)]
    sales = [(f"p{i}", f"c{i}", 1.0, SALE_AT + TICK * i, SALE_AT) for i in range(few + 1)]
    for number in (few, few + 1):
        assert [r.credited_sales for r in multi_touch_attribution(*tables(spark, clicks, sales[:number])).collect()] == [number]
    assert sizes == [0, few + 3]  # the clicks, and two ends for the last sale


def test_running_totals_over_stretches(spark):
    points = spark.createDataFrame([("x", at, 1) for at in (-7, -1, 0, 3, 3, 10, 25)] + [("y", 3, 5)], "key string, at long, n long")
    got = sorted((r.key, r["at"], r.total) for r in running_totals(points, ["key"], "at", "n", 5).collect())
    assert got == [("x", -7, 1), ("x", -1, 2), ("x", 0, 3), ("x", 3, 5), ("x", 3, 5), ("x", 10, 6), ("x", 25, 7), ("y", 3, 5)]


def test_cohorts_follow_calendar_months(spark):
    def at(month, day=1, year=2024):
        return dt.datetime(year, month, day, tzinfo=dt.timezone.utc)

    clicks = [click("a", "G", "u", at(1, 31)), click("b", "G", "u", at(3)), click("c", "G", "v", at(1, 2)), click("c", "G", "v", at(1, 2), at(5)),
              click("d", "G", "w", at(2)), click("e", "G", "nodate", None), click("f", "G", None, at(1))]
    purchases = [("p", "a", 4.0, at(3, 31), at(4)), ("q", "a", None, at(3, 30), at(4)), ("p", "a", 4.0, at(3, 31), at(9)),
                 ("r", "d", 1.5, at(12, 31, 2023), at(4)), ("s", "e", 9.0, at(4), at(4)), ("t", "c", -1.0, at(1, 3, 2025), at(4))]
    got = {(r.cohort_month, r.months_since): tuple(r)[2:] for r in cohort_revenue(*tables(spark, clicks, purchases)).collect()}
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert got == {
        (january, 0): (2, 2, 0, 0.0),
        (january, 2): (2, 1, 1, 4.0),
        (january, 12): (2, 0, 1, -1.0),
        (february, -2): (1, 0, 1, 1.5),
        (february, 0): (1, 1, 0, 0.0),
    }
