"""CSV files of series in differing layouts load together; all rows are made up for the test."""

import datetime as dt

import pytest

from tidemark.plans.jobs import ingest_series
from tidemark.sources.series_files import read_series_files

FILES = {
    "rates.csv": "DATE,POLRATE_001,GDP\n2020-01-01,1.5,\n2020-02-01,1e-3,7\n",
    "swapped.csv": '"CPIYOY ""core"", all",Date\r\n2.5,2020-01-01\r\n',
    "trends.csv": "week,buy gold,isPartial\n2020-01-05,<1,False\n2020-01-12,40,True\n",
    "header.csv": "Date,VOLIX\n",
    "empty.csv": "",
}


def test_layouts_load_together(spark, tmp_path):
    for name, text in FILES.items():
        (tmp_path / name).write_text(text)
    rows = {(r["series"], r["ts"].strftime("%m-%d")): r["value"] for r in
            ingest_series(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert rows == {
        ("interest_rate_001", "01-01"): 1.5, ("GDP", "01-01"): None, ("interest_rate_001", "02-01"): 0.001, ("GDP", "02-01"): 7,
        ('inflation "core", all', "01-01"): 2.5, ("trend_buy gold", "01-05"): 0.5, ("trend_buy gold", "01-12"): 40}
    without = spark.read.parquet(str(tmp_path / "out" / "files_without_data")).collect()
    assert sorted(r["file"].rsplit("/", 1)[1] for r in without) == ["empty.csv", "header.csv"]


def test_only_empty_files(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("")
    assert read_series_files(spark, str(tmp_path)).collect() == []
