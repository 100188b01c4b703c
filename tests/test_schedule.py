"""A whole scheduled run: equal to its parts done at once, repeatable, and undone when a step fails."""

import os

import pytest
from pyspark.sql import functions as F

from postlens import tables as tb
from postlens.functions import text as T
from postlens.operators import store as S
from postlens.plans import schedule


@pytest.fixture(scope="module")
def tables(spark, odd):
    found = {name: tb.read_table(spark, odd, name) for name in schedule.TABLES}
    found[tb.POSTS] = found[tb.POSTS].where("id is not null").dropDuplicates(["id"])
    return found


def rows(df):
    return sorted(map(tuple, df.select("_id", "full_text", "target").collect()), key=repr)


def test_a_run_without_topics_lands_nothing(spark, tables, scratch):
    blank = tables | {tb.NEWS_PAGES: tables[tb.NEWS_PAGES].withColumn("html", F.lit(None).cast("string"))}
    assert rows(schedule.scheduled_run(spark, blank, scratch)) == rows(tables[tb.LABELLED_POSTS])
    assert os.listdir(f"{scratch}/run=0") == ["topics"]
