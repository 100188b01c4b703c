"""postlens: topic and sentiment analytics over short social posts, on Spark.

The library turns crawled news pages into search topics, finds the posts that
mention them, cleans post text, scores it against a sentiment lexicon, keeps a
keyed store of labelled posts current (in batch or with Structured Streaming),
and trains a TF-IDF logistic-regression classifier with MLlib.

Layout:

* ``postlens.functions``  Column -> Column building blocks (text, HTML, hashing).
* ``postlens.operators``  DataFrame -> DataFrame operators (cleaning, scoring,
  topics, search, reports, learning, keyed upserts).
* ``postlens.sources``    readers and writers for landed page files, topic
  snapshots and the versioned labelled store.
* ``postlens.plans``      jobs over a folder of tables, one per question the
  library answers; each takes ``(spark, data_dir)`` and returns a DataFrame.
* ``postlens.streaming``  Structured Streaming jobs over landed files.
"""

__version__ = "0.1.0"
