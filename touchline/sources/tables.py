"""Readers for the raw tournament tables.

Each table lives as ``<root>/<name>.parquet`` (a file or a directory of part
files). Tables are always read with their declared schema, so a scan never
infers types and Parquet column pruning and filter pushdown apply as usual.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from touchline.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


# CSV options that keep every value as it was: blanks are not trimmed, NULL
# is written and read as the marker \N so that an empty string stays '', and
# timestamps keep their microseconds. (A text value that is exactly \N reads
# back as NULL.)
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV that ``read_csv`` reads back unchanged."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).option("quoteAll", "false").csv(path)


def read_csv(spark: SparkSession, path: str, name: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a CSV file with a header as table ``name``, or with the columns of ``schema``.

    Columns are found by their names in the header, in any order; further ones
    are left out, and a missing one is an error. All files of a folder have
    the same header; one that differs is an error. Whitespace is kept: a win condition of one blank means
    "nothing special" and must not become NULL or an empty string. Empty
    fields read as NULL.
    """
    declared = spark.createDataFrame([], schema or SCHEMAS[name]).schema
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    missing = sorted(set(declared.names) - set(header))
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}; its header is {', '.join(header)}")
    in_file = StructType([declared[c] if c in declared.names else StructField(c, StringType()) for c in header])
    return spark.read.schema(in_file).options(**CSV_OPTIONS, enforceSchema="false").csv(path).select(*(F.col(f"`{c}`") for c in declared.names))


# Quotes are doubled and values may hold line breaks, as most programs write them.
UNDECLARED_OPTIONS = {**CSV_OPTIONS, "escape": '"', "multiLine": "true"}
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def _column_names(header: str) -> list[str]:
    """Names of a header line; empty ones, and those that differ from an earlier one in case at most, get their place."""
    names: list[str] = []
    for i, name in enumerate(next(csv.reader([header]), [])):
        taken = {n.lower() for n in names}
        names.append(name if name and name.lower() not in taken else f"{name}_c{i}")
    return names


def _suits(value: Column) -> dict[str, Column]:
    """For each type, whether a text is exactly what a value of that type is written as; NULL for NULL."""
    whole, number = value.try_cast("bigint"), value.try_cast("double")
    is_whole = whole.cast("string") == value
    kinds = {"int": is_whole & value.try_cast("int").isNotNull(), "bigint": is_whole,
            "double": (is_whole & (F.abs(whole) <= 2**53)) | (number.cast("string") == value),
            "timestamp_ntz": value.rlike(_TIMESTAMP) & value.try_cast("timestamp_ntz").isNotNull()}
    return {kind: F.when(value.isNotNull(), F.coalesce(suits, F.lit(False))) for kind, suits in kinds.items()}


def read_undeclared_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with headers, without knowing their columns or types.

    Each file of a folder may have its own header: values go by name, and a column that a file lacks is NULL there. A column gets the first of the types
    int, bigint, double and timestamp that suits all its values, else it stays text; text that a number would not give back, such as ``007``,
    is no number. ``\\N`` reads as NULL. A header takes one line. Returns the columns in the order in which the headers name them.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
                                         F.monotonically_increasing_id().alias("line"))
    headers: dict[str, list[str]] = {}
    for row in lines.where("start = 0").groupBy("file").agg(F.min_by("value", "line").alias("header")).orderBy("file").collect():  # one row per file
        headers.setdefault(row.header, []).append(row.file)
    table = None
    for header, files in headers.items():
        schema = StructType([StructField(name, StringType()) for name in _column_names(header)])
        part = spark.read.schema(schema).options(**UNDECLARED_OPTIONS).csv(files)
        table = part if table is None else table.unionByName(part, allowMissingColumns=True)
    if table is None:
        raise ValueError(f"{path} holds no CSV file with a header")
    columns = {c: F.col("`" + c.replace("`", "``") + "`") for c in table.columns}
    fits = table.agg(*(F.bool_and(suits).alias(f"{i} {kind}") for i, c in enumerate(columns.values()) for kind, suits in _suits(c).items())).first()
    kinds = [next((kind for kind in _suits(F.lit("")) if fits[f"{i} {kind}"]), "string") for i in range(len(columns))]
    return table.select(*(column.cast(kind).alias(name) for (name, column), kind in zip(columns.items(), kinds)))


class Tables:
    """Lazily opened raw tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
