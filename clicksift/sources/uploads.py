"""Uploaded user-agent lists: a CSV file or a table with one UA per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def user_agent_lines(lines: DataFrame, column: str = "user_agent",
                     id_col: str | None = "upload_row_id") -> DataFrame:
    """One row per line whose ``column`` is not null: the line id (when the
    list has one) and the value as a string, untouched. A missing column is
    an error."""
    if column not in lines.columns:
        raise ValueError(f"column {column!r} not in the uploaded list ({lines.columns})")
    cols = ([F.col(id_col)] if id_col and id_col in lines.columns else []) + \
        [F.col(column).cast("string").alias("user_agent")]
    return lines.where(F.col(column).isNotNull()).select(*cols)


def read_user_agents_csv(spark: SparkSession, path: str, column: str = "user_agent") -> DataFrame:
    """Read the named column of a headed CSV file as strings, dropping
    nulls and keeping repeats; values are not trimmed."""
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    return user_agent_lines(raw, column, id_col=None)
