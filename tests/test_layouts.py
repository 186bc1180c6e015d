"""Vendor tables with differing column names in the bars layout."""

from datetime import datetime, timezone

from tidemark.sources.layouts import normalize_bars, refused_tables

# Made-up deliveries of three vendors.
ROWS = [
    ("a", " abc ", {"Datetime": "2024-01-02T00:00:00Z", "OPEN_ABC": "1.5", "high_abc": "2", "LOW_ABC": "1", "Close_Abc": "NaN",
                    "VOLUME_ABC": "7", "note": "x"}),
    ("b", "X", {"DATE": "2024-01-02T00:00:00Z", "Adj Close": "5", "Close": None, "High": "1", "Low": "1", "Open": "1", "Volume": None}),
    ("b", "X", {"DATE": "2024-01-02T00:00:00Z", "Adj Close": "5", "Close": None, "High": "1", "Low": "1", "Open": "1", "Volume": None}),
    ("c", "Y", {"timestamp": "2024-01-02T00:00:00Z", "adj close": "5", "High": "1", "Low": "1", "Open": "1", "Volume": "3"}),
    ("d", "Z", {"timestamp": "2024-01-02T00:00:00Z", "Close": "5", "High": "1", "Open": "1"}),
]


def test_layouts(spark):
    rows = spark.createDataFrame(ROWS, "table string, symbol string, cells map<string,string>")
    got = normalize_bars(rows).orderBy("symbol").collect()
    assert [tuple(r)[0:1] + tuple(r)[2:] for r in got] == [
        ("ABC", 1.5, 2.0, 1.0, None, 7), ("X", 1.0, 1.0, 1.0, None, None), ("X", 1.0, 1.0, 1.0, None, None),
        ("Y", 1.0, 1.0, 1.0, 5.0, 3)]
    day = datetime(2024, 1, 2, tzinfo=timezone.utc)
    assert {r.ts.astimezone(timezone.utc) for r in got} == {day}
    assert [tuple(r) for r in refused_tables(rows).collect()] == [("d", "Z", ["low", "volume"], 1)]


def test_names_of_a_row_are_compared_once(spark):
    """Whatever reads a column's place must not look for it again, as that took most of the time."""
    rows = spark.createDataFrame(ROWS, "table string, symbol string, cells map<string,string>")
    plan = normalize_bars(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("map_keys(") == 1
