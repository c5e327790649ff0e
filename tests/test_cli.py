"""The command line runs a job over a folder of tables and writes its result."""

from __future__ import annotations

import os

from immoflow.__main__ import JOBS, _value, main


def test_run_writes_result(spark, data_root, scratch, capsys):
    out = os.path.join(scratch, "count_by_fsa")
    assert main(["run", "count_by_fsa", "--data", f"{data_root}/sf0.01", "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["fsa", "listing_count"] and written.count() > 0
    assert main(["run", "search_listings", "--data", f"{data_root}/sf0.01", "--param", "min_bedrooms=4",
                 "--show", "1"]) == 0
    assert "url" in capsys.readouterr().out


def test_list_and_parameters(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(JOBS)
    assert _value("true") is True and _value("5") == 5 and _value("2.5") == 2.5 and _value("x") == "x"
