"""Classifying a CSV file by path."""

from __future__ import annotations

import csv

from clicksift.plans.uploads import classify_csv_file

# User agents made up for this test.
BOT = 'ExampleBot/1.0 (robots, "polite")'
BROWSER = "Mozilla/5.0 (X11; Linux x86_64; rv:128.0) Gecko/20100101 Firefox/128.0"


def test_csv_file_keeps_quotes_commas_and_repeats(spark, tables_root, scratch):
    with open(f"{scratch}/in.csv", "w", newline="", encoding="utf-8") as f:
        csv.writer(f).writerows([["n", "agent"], [1, BROWSER], [2, BOT], [3, ""], [4, BOT]])
    rules = spark.read.parquet(f"{tables_root}/odd/ua_rules.parquet")
    path = classify_csv_file(spark, f"{scratch}/in.csv", rules, f"{scratch}/out.csv", column="agent")
    with open(path, newline="", encoding="utf-8") as f:
        got = [(r["User_agent"], r["is_bot"]) for r in csv.DictReader(f)]
    assert got == [(BOT, "true"), (BOT, "true"), (BROWSER, "false")]
