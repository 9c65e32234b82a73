import corpus_pipeline as C

SCHEMA = "doc_id long, text string, n_chars long"
# Made-up documents: a row that is there twice, one id with two texts, and rows without an id.
TEXTS = [" ".join(f"{c}{k}" for k in range(150)) for c in "abcde"]
ROWS = [(7, TEXTS[0]), (7, TEXTS[0]), (3, TEXTS[1]), (3, TEXTS[2]), (None, TEXTS[3]), (None, TEXTS[4]),
        (None, TEXTS[1]), (9, TEXTS[2]), (2, None)]
ONCE = [(7, TEXTS[0]), (3, TEXTS[1]), (3, TEXTS[2]), (None, TEXTS[3]), (None, TEXTS[4])]


def documents(spark, rows):
    return spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], SCHEMA).repartition(3)


def in_order(rows):
    return sorted(((r[0], r[1]) for r in rows), key=str)


def test_one_row_of_each_text_stays(spark):
    docs = documents(spark, ROWS)
    for stage in (C.without_copies, C.without_near_copies):
        assert in_order(stage(spark, docs, "").collect()) == in_order([*ONCE, (2, None)])


def test_passages_are_cut_row_by_row(spark):
    # One id with two texts, and rows without an id: no text is repeated, so all stay whole.
    assert in_order(C.without_repeated_passages(spark, documents(spark, ONCE), "").collect()) == in_order(ONCE)
    # A row that is there twice repeats its own text, and stays two rows.
    assert in_order(C.without_repeated_passages(spark, documents(spark, ROWS[:2]), "").collect()) == [(7, ""), (7, "")]


def test_good_rows_stay_as_often_as_they_are_there(spark, scratch):
    # Without labels every text is good enough.
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    assert in_order(C.good_text(spark, documents(spark, ROWS), scratch).collect()) == in_order(ROWS)


def test_all_stages_in_a_row(spark, scratch):
    # Labels teach that made-up words with digits are good and that runs of one sign are not.
    good = [(100 + i, " ".join(f"{'fgh'[i % 3]}{i}x{k}" for k in range(60))) for i in range(30)]
    bad = [(200 + i, "#$ " * (20 + i)) for i in range(30)]
    near = [(50, TEXTS[0] + " one more word"), (51, None)]
    documents(spark, ROWS + good + bad + near).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200)) for i, _ in good + bad], "doc_id long, quality int").write.parquet(
        f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in C.STAGES[:-1]:
        out = stage(spark, docs, scratch)
        assert out.columns == docs.columns
        out.write.parquet(f"{scratch}/{name.replace(' ', '-')}")
        docs = spark.read.parquet(f"{scratch}/{name.replace(' ', '-')}")
    left = in_order(docs.where("text <> ''").collect())
    assert left == in_order([*ONCE, *good])
    pieces = C.run(spark, scratch)
    assert pieces.groupBy("doc_id").count().where("doc_id >= 100").count() == len(good)
    assert pieces.where("doc_id >= 200").isEmpty()


def test_row_numbers_are_unique_and_stay(spark, scratch):
    documents(spark, ROWS * 50).repartition(7).write.parquet(f"{scratch}/rows")
    table = spark.read.parquet(f"{scratch}/rows")
    first, again = ({r._row: (r.doc_id, r.text) for r in C.numbered(table).collect()} for _ in range(2))
    assert len(first) == 50 * len(ROWS) and first == again
