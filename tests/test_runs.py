"""The scheduled runs end to end, with their files, over sf0.01."""

from pyspark.sql import functions as F

from postlens.plans import runs, search
from postlens.sources import store as V


def test_headline_download_label_train(spark, sf001, scratch, capsys):
    def read(name):
        return spark.read.parquet(f"{sf001}/{name}.parquet")

    lexicon, modifiers = read("lexicon"), read("modifiers")
    topics = runs.extract_topics_run(spark, read("news_pages"), f"{scratch}/snapshots")
    assert topics.count() > 0
    # A newer snapshot with a topic that surely matches English posts.
    newest = spark.createDataFrame([("29991231000000", "the")], "stamp STRING, search STRING")
    runs.snapshots.write_topics(newest, f"{scratch}/snapshots")

    first = runs.download_run(spark, f"{scratch}/snapshots", read("posts"), f"{scratch}/cursors",
                              f"{scratch}/landing", stamp="20260615000000")
    n_first = first.count()
    # A restart after the cursors were saved lands nothing already landed.
    again = runs.download_run(spark, f"{scratch}/snapshots", read("posts"), f"{scratch}/cursors",
                              f"{scratch}/landing", stamp="20260615000100")
    assert again.join(first, ["search", "id"]).count() == 0
    assert n_first > 0

    initial = read("labelled_posts").select("_id", "full_text", "target")
    pattern = f"{scratch}/landing/*/*.txt"
    v0 = runs.label_run(spark, pattern, f"{scratch}/store", lexicon, modifiers, initial_store=initial)
    first_store = sorted(map(tuple, V.read_store(spark, f"{scratch}/store").collect()), key=repr)
    v1 = runs.label_run(spark, pattern, f"{scratch}/store", lexicon, modifiers)
    assert v1 == v0 + 1
    assert sorted(map(tuple, V.read_store(spark, f"{scratch}/store").collect()), key=repr) == first_store

    result = runs.train_run(spark, f"{scratch}/store").first()
    assert result["n_test"] > 0 and 0.0 <= result["accuracy"] <= 1.0
    assert "Accuracy: " in capsys.readouterr().out


def test_all_runs_in_turn_and_again(spark, sf001, scratch):
    newest = spark.createDataFrame([("29991231000000", "the")], "stamp STRING, search STRING")
    runs.snapshots.write_topics(newest, f"{scratch}/snapshots")
    first = runs.all_runs(spark, sf001, scratch).first()
    landed = spark.read.parquet(f"{scratch}/cursors").count()
    assert first["n_test"] > 0 and landed > 0
    assert runs.all_runs(spark, sf001, scratch).first() == first  # the cursors leave nothing new to land
    assert spark.read.parquet(f"{scratch}/cursors").count() == landed


def test_topic_sentiment_run_upserts(spark, sf001, scratch):
    def read(name):
        return spark.read.parquet(f"{sf001}/{name}.parquet")

    out = runs.topic_sentiment_run(spark, read("news_pages"), read("posts"), f"{scratch}/store",
                                   read("lexicon"), read("modifiers"))
    stored = V.read_store(spark, f"{scratch}/store")
    ids = {r["_id"] for r in out.select("_id").distinct().collect()}
    assert ids and ids == {r["_id"] for r in stored.where(F.col("_id").isin(list(ids))).collect()}
