"""Classifying an uploaded CSV file of user agents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicksift.operators.classify import classify_rows
from clicksift.sinks.files import write_audit
from clicksift.sources.uploads import read_user_agents_csv


def classify_csv_file(spark: SparkSession, path: str, rules: DataFrame, output: str, column: str = "user_agent",
                      min_votes: int = 1) -> str:
    """Write the verdict of every line of the headed CSV file at ``path`` to a new CSV file ``output``.

    Repeated UAs keep their lines; lines without a value in ``column`` are left out."""
    lines = read_user_agents_csv(spark, path, column).withColumnRenamed("user_agent", "User_agent")
    return write_audit(classify_rows(lines, "User_agent", rules, min_votes), output)
