"""Load time series from CSV files with differing headers in one job.

Macro and search-trend downloads agree on little: how many series a file
holds, where its date stands and what the vendor calls a series.  Every line
is split by one wide schema and named by its own file's header, so thousands
of layouts need no more scans than one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Common names of vendor codes, by the letters a code begins with.
COMMON_NAMES = {"POLRATE": "interest_rate", "CPIYOY": "inflation", "VOLIX": "vix_index"}
CSV = {"escape": '"'}


def read_series_files(spark: SparkSession, path: str, names: Mapping[str, str] = COMMON_NAMES) -> DataFrame:
    """Rows (series, ts, value) of all CSV files below a folder.

    The time is the column named Date or DATE, else the first one.  Files
    with a column isPartial hold search trends: that column is dropped and
    the others get ``trend_`` in front.  In other files the start of a code
    is replaced as `names` says.  Empty fields are null and ``<1`` is 0.5.
    Files without lines after the header give no rows.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"), "value",
        F.monotonically_increasing_id().alias("line"))
    headers = lines.filter("at = 0").groupBy("file").agg(F.min_by("value", "line").alias("header"), F.min("line").alias("first"))
    width = headers.agg(F.max(F.regexp_count("header", F.lit(",")))).first()[0]
    if width is None:
        return spark.createDataFrame([], "series string, ts timestamp, value double")
    columns = [f"c{i}" for i in range(width + 1)]
    schema = ", ".join(f"{c} string" for c in columns)

    def fields(line):
        split = F.from_csv(line, schema, CSV)
        return F.array(*[split.getField(c) for c in columns])

    code = F.col("cell.name")
    for start, common in names.items():
        code = F.when(F.col("cell.name").startswith(start), F.concat(F.lit(common), F.substr("cell.name", F.lit(len(start) + 1)))
                      ).otherwise(code)
    headers = headers.select("file", "first", fields("header").alias("names")).withColumns({
        "trends": F.array_contains("names", "isPartial"),
        "date": F.greatest(F.array_position("names", "Date"), F.array_position("names", "DATE"), F.lit(1))})
    cells = (lines.join(headers, "file").filter("line > first and trim(value) != ''").withColumn("fields", fields("value"))
             .withColumn("cell", F.explode(F.zip_with("names", "fields", lambda n, v: F.struct(n.alias("name"), v.alias("value")))))
             .filter("cell.name is not null and cell.name != names[int(date) - 1] and cell.name != 'isPartial'"))
    return cells.select(
        F.when(F.col("trends"), F.concat(F.lit("trend_"), "cell.name")).otherwise(code).alias("series"),
        F.expr("try_to_timestamp(fields[int(date) - 1])").alias("ts"),
        F.when(F.col("cell.value") == "<1", 0.5).otherwise(F.expr("try_cast(cell.value as double)")).alias("value"))


def files_without_data(spark: SparkSession, path: str) -> DataFrame:
    """Files below a folder that have no line after the header, or none at all."""
    text = spark.read.option("recursiveFileLookup", "true").text(path)
    every = spark.createDataFrame([(file,) for file in text.inputFiles()], "file string")
    full = (text.filter("trim(value) != ''").groupBy(F.col("_metadata.file_path").alias("file")).count()
            .filter("count > 1").select("file"))
    plain = F.regexp_replace("file", "^file:/+", "/")
    return every.withColumn("file", plain).join(full.withColumn("file", plain), "file", "left_anti")
