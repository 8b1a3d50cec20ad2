"""Attribution and KPI semantics on small click and purchase tables."""

import datetime as dt

import pytest

from signalyard.operators import marketing as mk

CLICKS_DDL = ("click_id string, campaign_id string, channel string, user_id string, "
              "click_timestamp timestamp, ingested_at timestamp")
PURCHASES_DDL = ("purchase_id string, click_id string, revenue double, purchase_timestamp timestamp, "
                 "ingested_at timestamp")
T0 = dt.datetime(2024, 3, 15, 10, 0, tzinfo=dt.timezone.utc)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def sample(spark):
    """Eleven clicks in two campaigns; three visitors of the search channel buy five times."""
    clicks = [
        (f"{channel[0]}{n}", campaign, channel, f"visitor-{n % 3}", at(n), at(n))
        for channel, campaign, count in (("Search", "launch", 8), ("Partner", "launch", 1), ("Partner", "renewal", 2))
        for n in range(count)
    ]
    purchases = [(f"order-{i}", click, amount, at(100 + i), at(100 + i))
                 for i, (click, amount) in enumerate([("S0", 2.5), ("S0", 4.0), ("S3", 8.0), ("S7", 0.25), ("S7", -0.75)])]
    return spark.createDataFrame(clicks, CLICKS_DDL), spark.createDataFrame(purchases, PURCHASES_DDL)


def test_sample_channel_kpis(spark):
    clicks, purchases = sample(spark)
    got = {r.channel: tuple(r)[1:] for r in mk.channel_kpis(clicks, purchases).collect()}
    # Eight search clicks, two of which count twice for their second purchase.
    assert got == {"Search": (10, 5, 50.0, 14.0), "Partner": (3, 0, 0.0, 0.0)}


def test_fan_out_orphans_nulls_and_late_purchases(spark):
    clicks = spark.createDataFrame(
        [("a", "k", "Google", "u1", at(0), at(0)),
         ("b", "k", None, "u2", at(1), at(1)),
         ("c", "k", "Email", "u3", at(2), at(2))],
        CLICKS_DDL,
    )
    purchases = spark.createDataFrame(
        [("p1", "a", 10.0, at(5), at(5)),
         ("p2", "a", None, at(6), at(6)),                               # a second purchase, no revenue
         ("p3", "zzz", 99.0, at(7), at(7)),                             # orphan: unknown click
         ("p4", None, 50.0, at(8), at(8)),                              # orphan: no click id
         ("p5", "b", 5.0, at(60 * 20), at(60 * 20))],                   # after midnight: still the click's day
        PURCHASES_DDL,
    )
    kpis = {r.channel: tuple(r)[1:] for r in mk.channel_kpis(clicks, purchases).collect()}
    assert kpis == {"Google": (2, 2, 100.0, 10.0), None: (1, 1, 100.0, 5.0), "Email": (1, 0, 0.0, 0.0)}
    assert mk.attribute_purchases(clicks, purchases).count() == 4
    daily = {r.channel: (r.total_clicks, r.total_purchases, r.report_date)
             for r in mk.daily_channel_kpis(clicks, purchases, "2024-03-15").collect()}
    assert daily[None] == (1, 1, dt.date(2024, 3, 15))
    orphans = sorted((r.purchase_id, r.reason) for r in mk.orphan_purchases(clicks, purchases).collect())
    assert orphans == [("p3", "unknown_click"), ("p4", "no_click_id")]


def test_repeated_click_rows_multiply(spark):
    clicks = spark.createDataFrame([("a", "k", "Google", "u", at(0), at(0))] * 2, CLICKS_DDL)
    purchases = spark.createDataFrame([("p1", "a", 1.0, at(1), at(1)), ("p2", "a", 2.0, at(2), at(2))], PURCHASES_DDL)
    assert mk.attribute_purchases(clicks, purchases).count() == 4
    (row,) = mk.channel_kpis(clicks, purchases).collect()
    assert (row.total_clicks, row.total_purchases, row.total_revenue) == (4, 4, 6.0)


def test_campaign_kpis_include_campaigns_without_clicks(spark):
    clicks, purchases = sample(spark)
    campaigns = spark.createDataFrame(
        [("launch", "Launch"), ("farewell", "Farewell")], "campaign_id string, campaign_name string"
    )
    got = {r.campaign_id: tuple(r)[2:] for r in mk.campaign_kpis(campaigns, clicks, purchases).collect()}
    assert got["farewell"] == (0, 0, None, 0.0)
    assert got["launch"][0] == 11


def test_unique_users_and_null_profile(spark):
    clicks, _ = sample(spark)
    users = {r.campaign_id: r.unique_users for r in mk.unique_users_by_campaign(clicks).collect()}
    assert users == {"launch": 3, "renewal": 2}
    assert {r.channel: r.total_clicks for r in mk.clicks_by_channel(clicks).collect()} == {"Search": 8, "Partner": 3}
    (row,) = mk.null_counts(clicks).collect()
    assert set(row) == {0}


def test_head_and_tail_order_puts_null_times_last(spark):
    clicks = spark.createDataFrame(
        [("b", "k", "G", "u", at(1), at(1)), ("a", "k", "G", "u", at(1), at(1)),
         ("z", "k", "G", "u", None, at(9)), ("c", "k", "G", "u", at(0), at(0))],
        CLICKS_DDL,
    )
    head = [r.click_id for r in mk.head_rows(clicks, 3, mk.event_order()).collect()]
    tail = [r.click_id for r in mk.tail_rows(clicks, 2, mk.event_order(), mk.event_order(True)).collect()]
    assert head == ["c", "a", "b"] and tail == ["b", "z"]


def test_malformed_day_is_an_error(spark):
    clicks, purchases = sample(spark)
    with pytest.raises(ValueError):
        mk.daily_channel_kpis(clicks, purchases, "2024-3-15")


def test_day_filter_reaches_the_scan(spark, small_dir):
    from signalyard.plans.marketing import clicks_on_date

    plan = clicks_on_date(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(click_timestamp), GreaterThanOrEqual(click_timestamp" in plan
