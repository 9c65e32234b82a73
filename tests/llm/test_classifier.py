import random

from pyspark.sql import functions as F

from coview.llm import classifier


def made_up(seed, good):
    """Made-up text: plain words, or words in capitals with signs."""
    r = random.Random(seed)
    words = ["".join(r.choices("abcdefgh", k=r.randint(2, 9))) for _ in range(r.randint(5, 60))]
    return " ".join(words) if good else " ".join(w.upper() + "!!" for w in words)


def test_held_out_accuracy_and_odd_rows(spark):
    rows = [(i, made_up(i, i % 3 > 0), int(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(-1, None, 0.5), (-2, "", 0.5), (-3, " \n", 0.5),
                                 (-4, "abc " * 50000, 0.5), (None, "abc de", 0.5)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (-1, None), (7777, 1)],
                                   "doc_id long, quality int")
    model = classifier.train(docs, labels, "quality", F.col("doc_id") % 2 == 0)
    got = {r.doc_id: r.score for r in classifier.scores(docs.repartition(3), model).collect()}
    assert len(got) == len(rows) + 5 and all(0 <= s <= 1 for s in got.values())
    held = [(got[i] >= 0.3) == y for i, _, y in rows if i % 2]
    assert sum(held) / len(held) > 0.97
    assert got[-1] == got[-2] == got[-3]


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = classifier.train(docs, labels, "quality", F.lit(True))
    assert classifier.scores(docs, model).count() == 0
    one = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    assert classifier.scores(one, model).first().score == 0.5
