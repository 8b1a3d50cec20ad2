"""The command-line entry point finds every report and runs one."""

import importlib
import inspect

from signalyard.__main__ import available_reports, main

MODULES = ["marketing", "names", "experiments", "kpi_report", "name_trends"]


def test_every_report_is_available():
    reports = available_reports()
    for name in MODULES:
        module = importlib.import_module(f"signalyard.plans.{name}")
        for attr, fn in vars(module).items():
            if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not attr.startswith("_"):
                if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                    assert attr in reports


def test_report_command_writes_parquet(spark, small_dir, tmp_path):
    out = str(tmp_path / "kpis")
    assert main(["report", "channel_kpis", "--data", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["report", "no_such_report", "--data", small_dir]) == 2
