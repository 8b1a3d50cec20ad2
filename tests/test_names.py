"""Name-trend operators on a small invented bronze table with hand-worked answers."""

import pytest
from pyspark.sql import functions as F

from signalyard.operators import names as nm
from signalyard.operators import quality as qa

DDL = "year int, first_name string, county string, sex string, count int"
BRONZE = [
    (2020, "ADA", "North", "F", 30),
    (2020, "ADA", "North", "F", 30),  # exact repeat
    (2020, "ADA", "South", "F", 20),
    (2020, "BEA", "North", "F", 20),
    (2020, "Ada", "North", "F", 5),
    (2021, "ADA", "North", "F", 10),
    (2021, "CAL", None, "M", 40),
    (1900, "DOV", "North", "M", 1),
    (1899, "DOV", "North", "M", 9),
    (None, "DOV", "North", "M", 9),
    (2021, "EVE", "North", "F", 0),
    (2021, "EVE", "South", "F", None),
]


@pytest.fixture
def bronze(spark):
    return spark.createDataFrame(BRONZE, DDL)


@pytest.fixture
def silver(bronze):
    return qa.clean_names(bronze)


def test_null_profile(bronze):
    (row,) = qa.null_counts(bronze).collect()
    assert row.asDict() == {"year": 1, "first_name": 0, "county": 1, "sex": 0, "count": 1}


def test_null_profile_on_empty_input_is_null(spark):
    (row,) = qa.null_counts(spark.createDataFrame([], DDL)).collect()
    assert all(v is None for v in row)


def test_data_loss_report(bronze, silver):
    (row,) = qa.data_loss_report(bronze, silver).collect()
    assert (row.initial_count, row.final_count, row.records_removed) == (12, 7, 5)
    assert row.data_loss_percentage == pytest.approx(41.6667, abs=1e-4)
    assert row.excessive_loss is True


def test_data_loss_report_on_empty_input(spark):
    empty = spark.createDataFrame([], DDL)
    (row,) = qa.data_loss_report(empty, empty).collect()
    assert row.data_loss_percentage is None and row.excessive_loss is None


def test_cleaning_is_idempotent(silver):
    again = qa.clean_names(silver)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, silver.collect()))


def test_rejected_rows_account_for_every_removed_row(bronze, silver):
    rejected = qa.rejected_rows(bronze).collect()
    reasons = sorted(r.reason for r in rejected)
    assert reasons == ["duplicate", "non_positive_count", "null_count", "null_year", "year_before_1900"]
    assert len(rejected) == bronze.count() - silver.count()


def test_rejected_rows_many_copies_across_partitions(spark):
    rows = [(2020, "ADA", "North", "F", 7)] * 50
    df = spark.createDataFrame(rows, DDL).repartition(7)
    rejected = qa.rejected_rows(df).collect()
    assert len(rejected) == 49 and {r.reason for r in rejected} == {"duplicate"}


def test_top_names_ties_gaps_and_repeats(silver):
    top = nm.top_names_by_year(silver).where((F.col("year") == 2020) & (F.col("sex") == "F"))
    got = sorted((r.first_name, r.county, r.rank) for r in top.collect())
    assert got == [("ADA", "North", 1), ("ADA", "South", 2), ("Ada", "North", 4), ("BEA", "North", 2)]


def test_yearly_stats(silver):
    row = nm.yearly_name_stats(silver).where((F.col("year") == 2020) & (F.col("sex") == "F")).first()
    assert (row.total_births, row.unique_names, row.avg_name_count) == (75, 3, 18.75)


def test_trend_sentence(silver):
    top = nm.top_names_by_year(silver)
    (row,) = nm.trend_insights(nm.long_term_trends(top, min_years=3)).collect()
    assert row.insight_summary == "ADA was in top 10 for 3 years (2020-2021) with average rank 1.3"
    assert row.analysis_type == "long_term_trend"


def test_regional_trends(silver):
    rows = nm.regional_trends(nm.top_names_by_year(silver), min_years=2).collect()
    assert [tuple(r) for r in rows] == [("North", "ADA", "F", 2)]
    assert nm.regional_trends(nm.top_names_by_year(silver).drop("county")) is None


def test_report_summary(silver):
    stats = nm.yearly_name_stats(silver)
    trends = nm.long_term_trends(nm.top_names_by_year(silver), min_years=3)
    (row,) = nm.report_summary(stats, nm.all_time_popular(silver), trends).collect()
    assert (row.first_year, row.last_year, row.total_years, row.total_names) == (1900, 2021, 3, 5)
    assert row.avg_yearly_births == pytest.approx(31.5)
    assert (row.longest_running_name, row.longest_running_years) == ("ADA", 3)


def test_report_summary_on_empty_input(spark):
    empty = spark.createDataFrame([], DDL)
    stats = nm.yearly_name_stats(empty)
    trends = nm.long_term_trends(nm.top_names_by_year(empty))
    (row,) = nm.report_summary(stats, nm.all_time_popular(empty), trends).collect()
    assert row.total_years == 0 and row.total_names == 0
    assert row.first_year is None and row.longest_running_name is None


def test_latest_year_uses_the_maximum_year(silver):
    rows = nm.latest_year_top_names(nm.top_names_by_year(silver)).collect()
    assert [(r.year, r.sex, r.first_name, r.rank) for r in rows] == [
        (2021, "F", "ADA", 1),
        (2021, "M", "CAL", 1),
    ]


def test_rank_changes_and_shares(spark):
    rows = [(2020, "A", "x", "F", 10), (2020, "B", "x", "F", 5), (2021, "A", "x", "F", 1),
            (2021, "B", "x", "F", 7), (2021, "B", "y", "F", 7), (2021, "C", "x", None, 3)]
    silver = spark.createDataFrame(rows, DDL)
    changes = {(r.year, r.first_name): (r.yearly_rank, r.previous_rank, r.rank_change)
               for r in nm.name_rank_changes(silver).collect()}
    assert changes[(2021, "B")] == (1, 2, 1)
    assert changes[(2021, "A")] == (2, 1, -1)
    assert changes[(2020, "A")] == (1, None, None)
    assert changes[(2021, "C")] == (1, None, None)
    shares = nm.name_share_by_year(silver).collect()
    by_group = {}
    for r in shares:
        by_group[(r.year, r.sex)] = by_group.get((r.year, r.sex), 0) + r.share
    assert all(total == pytest.approx(1.0) for total in by_group.values())


def test_trend_slope(spark):
    rows = [(2000 + i, "A", "x", "F", 10 + 3 * i) for i in range(6)] + [(2001, "B", "x", "F", 4)]
    (row,) = nm.name_trend_slope(spark.createDataFrame(rows, DDL)).collect()
    assert (row.first_name, row.years_present, row.first_year, row.last_year) == ("A", 6, 2000, 2005)
    assert row.slope == pytest.approx(3.0)
    assert row.mean_births == pytest.approx(17.5)


def test_sanitize_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["First Name", "Count (n)", "a/b-c"])
    assert qa.sanitize_columns(df).columns == ["First_Name", "Count_n", "a_b_c"]
    clash = spark.createDataFrame([(1, 2)], ["a b", "a_b"])
    with pytest.raises(ValueError):
        qa.sanitize_columns(clash)


def test_top_name_ranks_use_group_limit(silver):
    plan = nm.top_names_by_year(silver)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_totals_and_recent_years_by_hand(spark):
    rows = [(2009, "Ana", "A", "F", 3), (2020, "Ana", "A", "F", 5), (2020, "Ana", "B", "F", 4), (2020, "Jan", "A", "M", 7),
            (2020, None, "A", "F", 9), (2021, "Jan", "A", "M", 2)]
    silver = spark.createDataFrame(rows, "year int, first_name string, county string, sex string, count int")
    stats = nm.yearly_name_stats(silver)
    assert {tuple(r) for r in nm.yearly_totals(stats).collect()} == {(2009, 3), (2020, 25), (2021, 2)}
    assert {tuple(r) for r in nm.yearly_totals_by_sex(stats).collect()} == {
        (2009, "F", 3), (2020, "F", 18), (2020, "M", 7), (2021, "M", 2)}
    assert {r.year for r in nm.since_year(stats, 2020).collect()} == {2020, 2021}
    recent = nm.recent_top_names(nm.top_names_by_year(silver, n=2), 2020).collect()
    assert sorted(map(tuple, recent), key=str) == [
        (2020, "F", "Ana", 2), (2020, "F", None, 1), (2020, "M", "Jan", 1), (2021, "M", "Jan", 1)]
    assert [tuple(r) for r in nm.all_time_popular(silver, k=3).collect()] == [("Ana", "F", 12), (None, "F", 9), ("Jan", "M", 9)]
