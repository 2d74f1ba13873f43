"""Sources and labels whose rows repeat an id."""

from clipledger.llm import mixing, toxicity


def test_sources_of_repeated_rows_come_near_their_targets(spark):
    same = [(1, "a b c d", "b")] * 1000 + [(None, "e f g h", "c")] * 1000
    docs = spark.createDataFrame([(i, "x y z w", "a") for i in range(10, 1010)] + same, "doc_id long, text string, source string")
    runs = [sorted(((r.source, r.taken, r.target) for r in mixing.mix(docs.repartition(n)).collect())) for n in (3, 8)]
    assert runs[0] == runs[1] and len(runs[0]) == 3000
    for source in "abc":
        rows = [r for r in runs[0] if r[0] == source]
        assert abs(sum(r[1] for r in rows) - rows[0][2]) <= 4


def test_an_id_on_many_rows_gives_one_text_to_the_fit(spark):
    docs = spark.range(5000).selectExpr("id % 2 + 1 AS doc_id", "CONCAT('text ', id) AS text")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    assert toxicity.labelled_sample(docs, labels) == [("text 998", 1), ("text 999", 0)]
