"""Current spend per ad set and day in a named table, and what campaigns return."""

import datetime as dt

import pytest

from signalyard.operators.spend import campaign_returns, current_spend
from signalyard.plans.spend import SPEND_SCHEMA, catch_up_spend, merge_spend_reports
from signalyard.sources.upsert import create_if_missing
from signalyard.sources.workspace import new_run_database

from test_marketing import CLICKS_DDL, PURCHASES_DDL

JAN, FEB = dt.date(2024, 1, 30), dt.date(2024, 2, 2)


def reported(day, hour=0):
    return dt.datetime(2024, 2, day, hour, tzinfo=dt.timezone.utc)


REPORTS = [
    (1, "spring", JAN, 10.0, reported(1)),
    (1, "spring", JAN, None, reported(5)),  # a correction to an unknown amount
    (1, "spring", FEB, 3.0, reported(3)),
    (2, "spring", FEB, 7.0, reported(3, 1)),
    (2, None, FEB, 8.0, reported(3, 1)),  # at the same time: the higher amount counts
    (3, None, FEB, 1.0, reported(4)),
    (3, "autumn", FEB, 1.0, reported(4)),  # equal but for the campaign
]
CURRENT = {
    (1, "spring", JAN, None, 5),
    (1, "spring", FEB, 3.0, 3),
    (2, None, FEB, 8.0, 3),
    (3, "autumn", FEB, 1.0, 4),
}


def seen(df):
    rows = [(r.ad_set_id, r.campaign_id, r.spend_date, r.spend, r.reported_at.day) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.fixture
def table(spark):
    return f"{new_run_database(spark, 'spend-test')}.current_spend"


def test_latest_report_of_each_day(spark):
    assert seen(current_spend(spark.createDataFrame(REPORTS, SPEND_SCHEMA))) == CURRENT


@pytest.mark.parametrize("order", [(0, 1, 2, 3, 4, 5, 6), (6, 5, 4, 3, 2, 1, 0), (1, 4, 0, 6, 2, 3, 5)])
def test_merges_do_not_depend_on_order_or_repeats(spark, table, order):
    for rows in ([REPORTS[i] for i in order[:3]], [REPORTS[i] for i in order[2:]], [REPORTS[order[0]]]):
        merge_spend_reports(spark, spark.createDataFrame(rows, SPEND_SCHEMA), table)
    assert seen(spark.table(table)) == CURRENT


def test_merge_keeps_rows_and_months_that_a_batch_does_not_have(spark, table):
    merge_spend_reports(spark, spark.createDataFrame(REPORTS[:3], SPEND_SCHEMA), table)
    touched = merge_spend_reports(spark, spark.createDataFrame([(9, "x", FEB, 2.0, reported(9))], SPEND_SCHEMA), table)
    assert touched == [dt.date(2024, 2, 1)]
    assert {(r[0], r[2]) for r in seen(spark.table(table))} == {(1, JAN), (1, FEB), (9, FEB)}
    assert merge_spend_reports(spark, spark.createDataFrame([], SPEND_SCHEMA), table) == []


@pytest.mark.parametrize("days", [1, 4, 31])
def test_catching_up_in_steps_of_any_length(spark, table, days):
    assert seen(catch_up_spend(spark, spark.createDataFrame(REPORTS, SPEND_SCHEMA), table, days)) == CURRENT


def test_table_partitioned_otherwise_is_refused(spark, table):
    spark.createDataFrame(REPORTS, SPEND_SCHEMA).write.saveAsTable(table)
    with pytest.raises(ValueError, match="not partitioned"):
        create_if_missing(spark, table, SPEND_SCHEMA, "spend_date")
    assert spark.table(table).count() == len(REPORTS)


def test_campaign_returns_keep_what_one_side_has(spark):
    at = dt.datetime(2024, 2, 2, 23, 30, tzinfo=dt.timezone.utc)
    clicks = spark.createDataFrame(
        [("a", "spring", "G", "u", at, at), ("a", "spring", "G", "u", at, at), ("b", None, "G", "u", at, at),
         ("c", "winter", "G", "u", None, at)], CLICKS_DDL)
    later = at + dt.timedelta(hours=5)  # on the next day, yet it counts for the click's
    purchases = spark.createDataFrame([("p", "a", 6.0, later, later), ("q", "a", None, later, later)], PURCHASES_DDL)
    spend = current_spend(spark.createDataFrame(REPORTS, SPEND_SCHEMA))
    got = {(r.campaign_id, r.day): tuple(r)[2:] for r in campaign_returns(spend, clicks, purchases).collect()}
    assert got == {
        ("spring", JAN): (0.0, 0, 0, 0.0, None, None, None),
        ("spring", FEB): (3.0, 4, 4, 12.0, 0.75, 0.75, 4.0),
        (None, FEB): (8.0, 1, 0, 0.0, 8.0, None, 0.0),
        ("autumn", FEB): (1.0, 0, 0, 0.0, None, None, 0.0),
        ("winter", None): (0.0, 1, 0, 0.0, 0.0, None, None),
    }
