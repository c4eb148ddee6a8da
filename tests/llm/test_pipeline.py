import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def near_copies_left(spark, rows):
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)
    left = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert left.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in left.collect()), key=str)


def test_near_copies_leave_one_row_whatever_their_ids(spark):
    river, mill, long = "the river rose by night", "a mill stood on the hill", "word " * 50_000
    rows = [(5, river), (3, river), (None, river), (None, mill), (None, mill), (8, long), (8, long),
            (9, "one id with"), (9, "two different texts here"), (4, None), (6, "")]
    assert near_copies_left(spark, rows) == sorted(
        [(3, river), (None, mill), (8, long), (9, "one id with"), (9, "two different texts here"), (4, None)], key=str)


def test_no_documents_leave_none(spark):
    assert near_copies_left(spark, []) == []
