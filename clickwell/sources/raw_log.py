"""Permissive parsing of the raw tab-separated click log.

Each text line is one record with a fixed 40-field layout: the label, 13
integer features and 26 categories. Parsing never rejects a line: a bad
integer becomes null, a short line is padded with nulls and fields past
the 40th are dropped. Only lines that are empty (after removing one
trailing carriage return) yield no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from clickwell.functions.parsing import empty_to_null, strict_int, strip_one_cr
from clickwell.layout import CATEGORICAL, LABEL, NUMERIC

FIELD_COUNT = 1 + len(NUMERIC) + len(CATEGORICAL)
INT_FIELDS = [LABEL, *NUMERIC]
PARSED_COLUMNS = [LABEL, *NUMERIC, *CATEGORICAL]


def log_schema() -> StructType:
    """The fixed 40-column schema: click and I1-I13 as int, C1-C26 as string."""
    return StructType([StructField(c, IntegerType()) for c in INT_FIELDS] +
                      [StructField(c, StringType()) for c in CATEGORICAL])


def clean_line(line: Column) -> Column:
    return strip_one_cr(line)


def _fields(line: Column) -> Column:
    return F.split(line, "\t", -1)


def parse_fields(line: Column) -> list[Column]:
    """Typed columns for the 40 fields of a cleaned line."""
    arr = _fields(line)
    cols = []
    for i, name in enumerate(PARSED_COLUMNS):
        field = F.get(arr, i)
        if name in INT_FIELDS:
            cols.append(strict_int(field).alias(name))
        else:
            cols.append(empty_to_null(field).alias(name))
    return cols


def parse_lines(lines: DataFrame, line_col: str = "line", carry: list[str] | None = None) -> DataFrame:
    """One typed row per non-empty line; ``carry`` columns are kept in front."""
    carry = carry or []
    cleaned = lines.select(*carry, clean_line(F.col(line_col)).alias("_line")).filter(F.col("_line") != "")
    return cleaned.select(*carry, *parse_fields(F.col("_line")))


def read_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless tab-separated files with the fixed layout, keeping every non-empty line.

    The text is read as lines and parsed with the strict rules above rather
    than by the CSV reader, whose integer parsing trims spaces.
    """
    text = spark.read.text(path).select(F.col("value").alias("line"), F.input_file_name().alias("file_name"))
    return parse_lines(text, "line", ["file_name"])


def line_flags(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Per line: blank, header, short, long and bad_number flags for delivery checks."""
    line = clean_line(F.col(line_col))
    arr = _fields(line)
    n = F.size(arr)
    blank = line == ""
    header = ~blank & (F.get(arr, 0) == "click")
    regular = ~blank & ~header
    bad_fields = [
        (F.get(arr, i).isNotNull() & (F.get(arr, i) != "") & strict_int(F.get(arr, i)).isNull())
        for i in range(len(INT_FIELDS))
    ]
    any_bad = bad_fields[0]
    for b in bad_fields[1:]:
        any_bad = any_bad | b
    return lines.withColumns({
        "blank": blank, "header": header, "short": regular & (n < FIELD_COUNT),
        "long": regular & (n > FIELD_COUNT), "bad_number": regular & any_bad,
    })


RAW_LINE_SCHEMA = StructType([StructField("file_name", StringType()), StructField("line_no", LongType()),
                              StructField("line", StringType())])
