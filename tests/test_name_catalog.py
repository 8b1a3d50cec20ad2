"""CSV files with awkward values, and the name pipeline on catalog tables."""

import os
import tempfile

import pytest

from signalyard.plans.name_trends import CatalogLayout, run_name_trends_in_catalog
from signalyard.sources.tables import read_csv
from signalyard.sources.workspace import new_run_database

HEADER = "Year,First Name,County,Sex,Count\n"


def csv_file(text):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "names.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_csv_values_survive(spark):
    path = csv_file(HEADER + '2001," Ana\r\nMaria ","Kings, ""upper""",F,7\n,\\,,Ø"x,\n2002,"a\\""b",\' ,M,5\n')
    rows = read_csv(spark, path, types={"Year": "int", "Count": "int"}, line_sep="\n").collect()
    assert [tuple(r) for r in rows] == [
        (2001, " Ana\r\nMaria ", 'Kings, "upper"', "F", 7),
        (None, "\\", None, 'Ø"x', None),
        (2002, 'a\\"b', "' ", "M", 5),
    ]


def test_csv_columns_go_by_header(spark):
    path = csv_file("b,a\r\n1,x\r\n2,y\r\n")
    df = read_csv(spark, path, types={"b": "long"})
    assert df.dtypes == [("b", "bigint"), ("a", "string")] and [tuple(r) for r in df.collect()] == [(1, "x"), (2, "y")]
    with pytest.raises(ValueError, match="lacks"):
        read_csv(spark, path, types={"c": "int"})


def test_second_run_over_the_same_tables_changes_nothing(spark):
    counts = [(year, name, county, sex, n) for year in range(2000, 2006)
              for name, sex, n in (("Ana", "F", 9), ("Eva", "F", 8), ("Jan", "M", 7)) for county in ("A", "B")]
    lines = [",".join(map(str, row)) for row in [*counts, counts[0], (1800, "Old", "A", "F", 5), (2001, "Few", "A", "F", 0)]]
    path = csv_file(HEADER + "\n".join(lines) + "\n")
    tables = CatalogLayout.in_database(new_run_database(spark, "names-test"))
    types = {"Year": "int", "Count": "int"}

    def run():
        inventory = {r.layer: (r.row_count, r.column_names) for r in run_name_trends_in_catalog(spark, path, tables, types).collect()}
        return inventory, sorted(map(tuple, spark.table(tables.insights).collect()))

    first = run()
    assert first[0] == {
        "bronze": (39, "Year,First_Name,County,Sex,Count"),
        "silver": (36, "Year,First_Name,County,Sex,Count"),
        "top_names_by_year": (36, "Year,Sex,First_Name,Count,County,rank"),
        "yearly_stats": (12, "Year,Sex,total_births,unique_names,avg_name_count"),
        "all_time_popular": (3, "First_Name,Sex,total_count_all_time"),
        "insights": (3, "analysis_type,First_Name,Sex,years_in_top_10,first_top_year,last_top_year,average_rank,insight_summary"),
    }
    assert run() == first
