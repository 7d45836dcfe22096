"""Readers for landed staging feeds.

Landed feeds are positional delimited text: one header line per file, ``?``
for NULL, quotes as ordinary characters and empty fields kept as ``''``.
The same tables may also be stored as Parquet with one string column per
field; :func:`read_staging` reads that form and applies the NULL token.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.functions import NULL_TOKEN, null_token
from wavelake.schemas import STAGING_COLUMNS

# A separator that never occurs in landed text, so that the CSV reader hands
# over each line whole; only its per-file header skipping is used.
_WHOLE_LINE_SEP = "\u0000"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """``value`` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_sentinel(df: DataFrame, token: str = NULL_TOKEN, columns: Sequence[str] | None = None) -> DataFrame:
    """Turn fields that are exactly ``token`` into NULL; other values are kept.

    Built as one ``selectExpr``, which is much cheaper to construct than
    hundreds of separate column objects for the wide feed.
    """
    targets = set(columns if columns is not None else df.columns)
    literal = sql_text(token)
    return df.selectExpr(*[
        f"nullif({_quoted(c)}, {literal}) AS {_quoted(c)}" if c in targets else _quoted(c) for c in df.columns
    ])


def string_schema(columns: Sequence[str]) -> str:
    """A schema of nullable strings with the given column names."""
    return ", ".join(f"`{c}` string" for c in columns)


def read_staging(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
                 token: str = NULL_TOKEN) -> DataFrame:
    """Read a staging table stored as Parquet strings, with ``token`` as NULL.

    With ``columns`` the schema is declared instead of read from the file
    footers. Projection and the NULL mapping are lazy, so a job that uses
    three columns of a 218-column feed reads only those three.
    """
    reader = spark.read.schema(string_schema(columns)) if columns else spark.read
    return null_sentinel(reader.parquet(path), token)


def read_lines(spark: SparkSession, path: str, skip_header: bool = True) -> DataFrame:
    """Lines of the text files under ``path`` as a ``value`` column.

    With ``skip_header`` the first line of every file is dropped, whatever
    it holds, as a landed file's own header.
    """
    reader = (
        spark.read.format("csv")
        .option("sep", _WHOLE_LINE_SEP)
        .option("quote", "")
        .option("header", str(skip_header).lower())
        .option("nullValue", _WHOLE_LINE_SEP)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .schema("value string")
    )
    return reader.load(path)


def split_fields(lines: DataFrame, columns: Sequence[str], sep: str, token: str = NULL_TOKEN) -> DataFrame:
    """Split ``value`` on ``sep`` by position into string ``columns``.

    A short line pads the missing columns with NULL; extra fields are
    ignored; ``token`` becomes NULL and ``''`` stays ``''``.
    """
    pattern = "\\" + sep if sep in r"\|.^$*+?()[]{}" else sep
    fields = lines.select(F.split(F.col("value"), pattern, -1).alias("_fields"))
    return fields.select(*[null_token(F.get(F.col("_fields"), i), token).alias(c) for i, c in enumerate(columns)])


def landed_data_lines(spark: SparkSession, path: str, columns: Sequence[str], sep: str) -> DataFrame:
    """Lines of a landed folder that are not a header.

    Landing splits and merges files, so a header may stand anywhere. It is
    known by its content: the column titles, in any case, quoted or not.
    """
    titles = sep.join(columns).lower()
    lines = read_lines(spark, path, skip_header=False)
    return lines.filter(F.lower(F.replace("value", F.lit('"'), F.lit(""))) != titles)


def scan_pipe_staging(spark: SparkSession, path: str, columns: Sequence[str], landed: bool = False) -> DataFrame:
    """Read pipe-delimited staging files by position into string columns.

    ``landed`` says that the files are parts written by a landing job
    instead of original files, each with its header.
    """
    lines = landed_data_lines(spark, path, columns, "|") if landed else read_lines(spark, path)
    return split_fields(lines, columns, "|")


def scan_tab_staging(spark: SparkSession, path: str, columns: Sequence[str], landed: bool = False) -> DataFrame:
    """Read the tab-delimited legacy feed by position into string columns; ``landed`` as for pipes."""
    lines = landed_data_lines(spark, path, columns, "\t") if landed else read_lines(spark, path)
    return split_fields(lines, columns, "\t")


def scan_catalog_table(spark: SparkSession, name: str, path: str, columns: Sequence[str] | None = None,
                       sep: str = "|", landed: bool = False) -> DataFrame:
    """Declare ``name`` in the catalog over a staging folder and read it by name.

    ``columns`` defaults to the known column list of a staging feed of
    that name; ``landed`` is as for :func:`scan_pipe_staging`.
    """
    cols = columns if columns is not None else STAGING_COLUMNS[name]
    lines = landed_data_lines(spark, path, cols, sep) if landed else read_lines(spark, path)
    split_fields(lines, cols, sep).createOrReplaceTempView(name)
    return spark.table(name)


def scan_quoted_csv(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """Read a header CSV with ``"`` quoting, all columns as strings.

    Doubled quotes inside a quoted value are undoubled, an empty unquoted
    field is NULL, and ``?`` is an ordinary value here.
    """
    return (
        spark.read.option("header", "true")
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )

