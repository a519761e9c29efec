"""Loading the shop's raw CSV exports (header line, dates as yyyy-MM-dd) into typed tables.

Columns are found by their names in the header. Types are declared, never inferred, and a value
that does not fit its type fails the load: nothing but an empty field or NaN becomes missing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import SCHEMAS

EXPORTS = ("sku_info", "user_info", "user_action", "user_order")


def export_fields(name: str) -> list[T.StructField]:
    """The columns of a table that its export has: all but the arrival time."""
    return [f for f in SCHEMAS[name].fields if f.name != "ingest_ts"]


def _typed(field: T.StructField) -> Column:
    raw, kind = F.col(f"`{field.name}`"), field.dataType.simpleString()
    value = raw.try_cast(kind)
    misfit = value.isNull()
    if kind == "date":  # a cast would also take a year or a month alone
        misfit |= ~raw.rlike(r"\A\d{4}-\d{2}-\d{2}\z")
    problem = F.concat(F.lit(f"{field.name} is no {kind}: "), raw)
    checked = F.when(raw.isNotNull() & misfit, F.raise_error(problem).cast(kind)).otherwise(value)
    return (F.nanvl(checked, F.lit(None).cast(kind)) if kind == "double" else checked).alias(field.name)


def read_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The export of table ``name`` at ``path``, typed. Files of one export share their header; lines with
    missing or surplus fields, and files with another header, fail when they are read."""
    lines = spark.read.option("header", True).option("mode", "FAILFAST").option("enforceSchema", False)
    return lines.option("columnPruning", False).csv(path).select(*[_typed(f) for f in export_fields(name)])


def column_report(table: DataFrame, name: str) -> DataFrame:
    """One row per column: ``source, field, rows, missing, distinct_values, low, high`` (dates as days since 1970-01-01).

    Values are counted per column first, so that a frequent one costs a row per task.
    """
    def entry(field: T.StructField) -> Column:
        value = F.col(field.name)
        number = F.unix_date(value) if isinstance(field.dataType, T.DateType) else value
        return F.struct(F.lit(field.name).alias("field"), value.cast("string").alias("value"), number.cast("double").alias("number"))

    entries = table.select(F.explode(F.array(*map(entry, table.schema.fields))).alias("e")).select("e.*")
    found = (entries.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"), F.min("number").alias("number"))
             .groupBy("field").agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("missing"),
                                   F.count("value").alias("distinct_values"), F.min("number").alias("low"), F.max("number").alias("high")))
    fields = table.sparkSession.createDataFrame([(name, f.name) for f in table.schema.fields], "source string, field string")
    return (fields.join(found, "field", "left").fillna(0, ["rows", "missing", "distinct_values"])
            .select("source", "field", "rows", "missing", "distinct_values", "low", "high"))


def load_exports(spark: SparkSession, exports: dict[str, str], out_dir: str) -> DataFrame:
    """Store each export (table name -> path) as a typed table below ``out_dir`` and report on what was stored."""
    reports = []
    for name, path in exports.items():
        read_export(spark, path, name).write.mode("overwrite").parquet(f"{out_dir}/{name}.parquet")
        stored = spark.read.schema(T.StructType(export_fields(name))).parquet(f"{out_dir}/{name}.parquet")
        reports.append(column_report(stored, name))
    return reduce(DataFrame.union, reports)
