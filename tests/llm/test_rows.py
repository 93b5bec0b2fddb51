"""Keeping documents whose columns have any names; the rows are made up."""

from worklog.llm.exact_dedup import drop_exact_duplicates


def test_columns_with_clashing_names_stay(spark):
    names = ["doc_id", "text", "key", "kept_key", "_row_key", "doc", "a.b"]
    rows = [(1, "x", 1, 2, 3, 4, 5), (2, "x", 6, 7, 8, 9, 10), (2, "x", 6, 7, 8, 9, 10), (None, None, 0, 0, 0, 0, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"`{n}` int" for n in names[2:]))
    kept = drop_exact_duplicates(docs)
    assert kept.columns == names
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([rows[1], rows[3]], key=repr)
