"""CSV exports held as a table of lines (file_name, line_no, line).

Each file's line 1 is its header.  Fields split at commas outside double
quotes; the field count of a line is the number of such commas plus one, found
with two regular-expression replacements on the JVM.  Records are parsed with
Spark's own CSV parser (``from_csv``) and typed by one inference aggregation:
a column is int, bigint or double when every non-empty field casts to it, else
string.  A line is compared with its own file's header through a join on the
file name (header side: one row per file), so files are never gathered into
one task and AQE can split a hot file.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Inferred types, narrowest first.
_NUMERIC_TYPES = ("int", "bigint", "double")
# Codes such as 1D or NaN would cast to double, but are text.
_PLAIN_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def field_count(line: Column) -> Column:
    """Commas outside double-quoted sections, plus one."""
    unquoted = F.regexp_replace(line, '"[^"]*"', "")
    return F.length(F.regexp_replace(unquoted, "[^,]", "")) + F.lit(1)


def is_blank(line: Column) -> Column:
    return F.trim(line) == F.lit("")


def header_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("line_no") == 1).select(
        "file_name", F.col("line").alias("header"), field_count(F.col("line")).alias("expected"))


def records_with_counts(lines: DataFrame) -> DataFrame:
    """Non-blank, non-header lines with their field count and their file's header count."""
    body = lines.filter((F.col("line_no") > 1) & ~is_blank(F.col("line")))
    body = body.withColumn("fields", field_count(F.col("line")))
    return body.join(header_lines(lines), "file_name")


def bad_field_counts(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, problem, fields, expected) for records whose field count is off."""
    recs = records_with_counts(lines).filter(F.col("fields") != F.col("expected"))
    problem = F.when(F.col("fields") < F.col("expected"), F.lit("too_few_fields")).otherwise(F.lit("too_many_fields"))
    return recs.select("file_name", F.col("line_no").cast("int"), problem.alias("problem"),
                       F.col("fields").cast("int"), F.col("expected").cast("int"))


def shared_header(lines: DataFrame) -> list[str]:
    """Column names of the header every file shares (an error if files disagree)."""
    headers = [r["line"] for r in lines.filter(F.col("line_no") == 1).select("line").distinct().limit(2).collect()]
    if len(headers) != 1:
        raise ValueError(f"expected one shared header, found {len(headers)}")
    return next(csv.reader([headers[0]]))


def parse_records(lines: DataFrame, names: list[str]) -> DataFrame:
    """Well-formed records split into string columns (empty field -> null, quotes removed)."""
    recs = records_with_counts(lines).filter(F.col("fields") == F.col("expected"))
    schema = ", ".join(f"_c{i} string" for i in range(len(names)))
    parsed = recs.select(F.from_csv(F.col("line"), schema, {"mode": "PERMISSIVE", "escape": '"'}).alias("_r"))
    return parsed.select("_r.*").toDF(*names)


def infer_types(records: DataFrame) -> dict[str, str]:
    """Narrowest of int, bigint, double, string that parses every non-null field; one pass."""
    aggs = []
    by_place = records.toDF(*[f"_c{i}" for i in range(len(records.columns))])
    for i in range(len(records.columns)):
        x = F.col(f"_c{i}")
        aggs.append(F.count(x).alias(f"_n{i}"))
        number = F.when(F.trim(x).rlike(_PLAIN_NUMBER), x)
        for t in _NUMERIC_TYPES:
            aggs.append(F.count(number.try_cast(t)).alias(f"_{t}{i}"))
    row = by_place.agg(*aggs).first()
    types = {}
    for i, c in enumerate(records.columns):
        n = row[f"_n{i}"]
        chosen = "string"
        if n:
            for t in _NUMERIC_TYPES:
                if row[f"_{t}{i}"] == n:
                    chosen = t
                    break
        types[c] = chosen
    return types


def load_csv_lines(lines: DataFrame) -> DataFrame:
    """Typed records of all files: header names, inferred types, bad field counts left out."""
    names = shared_header(lines)
    records = parse_records(lines, names)
    types = infer_types(records)
    by_place = records.toDF(*[f"_c{i}" for i in range(len(names))])
    return by_place.select([F.col(f"_c{i}").try_cast(types[c]).alias(c) for i, c in enumerate(names)])
