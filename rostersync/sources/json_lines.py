"""Reader for directory exports in JSON Lines format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rostersync.sources import schemas

_LINE_SCHEMA = StructType(
    [*schemas.DIR_ENTRIES, StructField("_unreadable", StringType())]
)


def read_entries(spark: SparkSession, path: str) -> DataFrame:
    """Parse JSON records with ``dn`` and ``attrs`` fields into ``dn``, ``attrs``, ``problem`` and ``raw`` columns.

    Attribute names are lowercased. ``problem`` and ``raw`` are null for valid records.
    """
    lines = spark.read.text(path).where(F.trim("value") != "")
    entry = F.from_json(
        "value", _LINE_SCHEMA, {"columnNameOfCorruptRecord": "_unreadable"}
    )
    # A generator expression makes Spark parse each line once instead of reparsing it in every downstream filter.
    parsed = lines.select("value", F.inline(F.array(entry)))
    parsed = parsed.withColumn(
        "names", F.transform(F.map_keys("attrs"), lambda name: F.lower(name))
    )
    problem = (
        F.when(F.col("_unreadable").isNotNull(), "unreadable")
        .when(F.col("dn").isNull(), "no_dn")
        .when(
            F.array_size(F.array_distinct("names")) < F.array_size("names"),
            "repeated_attribute",
        )
    )
    is_valid = F.col("problem").isNull()
    return parsed.withColumn("problem", problem).select(
        F.when(is_valid, F.col("dn")).alias("dn"),
        F.when(is_valid, F.map_from_arrays("names", F.map_values("attrs"))).alias(
            "attrs"
        ),
        "problem",
        F.when(~is_valid, F.col("value")).alias("raw"),
    )
