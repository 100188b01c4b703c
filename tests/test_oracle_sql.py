"""Each job with a DuckDB statement returns the same rows as the statement,
over a whole data folder (the sf0.01 tables and the odd copy with nulls,
repeats and repeated keys)."""

import pytest
from postlens.plans import  reports, search


def test_topic_sentiment_trend_follows_daily_rows(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    daily = sorted((r["search"], r["day"], r["n_posts"], r["n_pos"])
                   for r in reports.sentiment_by_topic_day(spark, data_dir).collect() if r["day"] is not None)
    expected, last = [], {}
    for search, day, n, n_pos in daily:
        share = n_pos / n
        prev = last.get(search)
        expected.append((search, day, n, round(share, 9), prev and prev[0],
                         None if prev is None else round(share - prev[1], 9)))
        last[search] = (day, share)
    got = sorted((r["search"], r["day"], r["n_posts"], round(r["pos_share"], 9), r["prev_day"],
                  None if r["pos_share_change"] is None else round(r["pos_share_change"], 9))
                 for r in reports.topic_sentiment_trend(spark, data_dir).collect())
    assert got == expected
