"""The location catalog as one JSON object file mapping location id to name.

The object is written as one member per line, in ascending numeric id
order: members are rendered in parallel with ``to_json`` (which leaves
non-ASCII characters unescaped), range-sorted across tasks, and streamed by
a single writer into the one file the format requires, without collecting
the catalog into one row or onto the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_catalog_json(current: DataFrame, path: str) -> None:
    """Writes ``{"id": "name", ...}`` for the current catalog as one UTF-8 text file under ``path``."""
    spark = current.sparkSession
    first_id = current.agg(F.min("location_id")).first()[0]
    member = F.expr("substring(_j, 2, length(_j) - 2)")
    members = current.select(
        F.lit(1).alias("_section"),
        F.col("location_id").alias("_id"),
        F.to_json(F.create_map(F.col("location_id").cast("string"), F.col("name"))).alias("_j"),
    ).select(
        "_section",
        "_id",
        F.when(F.col("_id") == F.lit(first_id), member).otherwise(F.concat(F.lit(","), member)).alias("value"),
    )
    braces = spark.createDataFrame([(0, 0, "{"), (2, 0, "}")], "_section int, _id long, value string")
    lines = braces.unionByName(members.select(F.col("_section").cast("int"), "_id", "value"))
    lines.orderBy("_section", "_id").coalesce(1).select("value").write.text(path)


def _members_by_line(spark: SparkSession, path: str) -> DataFrame:
    """Each non-brace line read as one member; NULL where a line is not a whole member."""
    lines = spark.read.text(path).select(F.trim(F.col("value")).alias("_l"))
    lines = lines.where(~F.col("_l").isin("", "{", "}"))
    member = F.regexp_extract("_l", r"^,?\s*(.*?)\s*,?$", 1)
    return lines.select(F.from_json(F.concat(F.lit("{"), member, F.lit("}")), "map<string,string>").alias("_m"))


def read_catalog_json(spark: SparkSession, path: str) -> DataFrame:
    """Reads a catalog JSON object back as (location_key, name) rows.

    A file with one member per line (as written by :func:`write_catalog_json`
    or any pretty printer) is parsed line by line in parallel; any other
    layout is parsed whole, as one JSON value must be.
    """
    by_line = _members_by_line(spark, path)
    if by_line.where(F.col("_m").isNull() | (F.size("_m") != 1)).limit(1).count() == 0:
        return by_line.select(F.explode("_m").alias("location_key", "name"))
    text = spark.read.text(path, wholetext=True)
    parsed = text.select(F.from_json("value", "map<string,string>").alias("_m"))
    return parsed.select(F.explode("_m").alias("location_key", "name"))
