"""Toxicity and quality scores of whole tables: odd rows, repeated rows, and no rows at all."""

import pytest

from feira.llm import quality, toxicity
from feira.llm.labelled import held_out, training_sample

SCHEMA = "doc_id long, text string, id string, label string, score string, labelled_id long"
#: Each query, its model and the way the model scores one text.
SCORERS = [
    (toxicity.run_toxicity, toxicity.fit_on_tables, lambda model, text: model.score(text)),
    (
        quality.run_quality,
        lambda spark, folder: quality.fit_quality(
            training_sample(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"), "quality")
        ),
        lambda model, text: model.scores(quality._statistics([text]))[0],
    ),
]


def write_tables(spark, folder, texts, labels):
    """Documents with columns whose names the scorers use themselves, and labels by id."""
    rows = [(doc_id, text, "x", "y", "z", 1) for doc_id, text in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


@pytest.mark.parametrize("run, fit, score", SCORERS)
def test_each_row_is_scored_like_its_text_alone(spark, scratch, run, fit, score):
    # The texts and the insult are made up for the test.
    texts = [(k, f"You blarg number {k}, what a blarg of kind {k * 3}! " if k % 4 == 0 else f"A calm text {k} about {k * 7} things. ") for k in range(240)]
    texts += [(500, None), (501, ""), (502, " \n\t"), (503, "blarg calm " * 200_000), (504, "é" * 100_000), (505, "same"), (505, "same"), (None, "no id")]
    write_tables(spark, scratch, texts, [(k, k % 2, int(k % 4 == 0)) for k in range(240)] + [(500, None, None), (501, 0, 0), (900, 1, 1)])
    found = [tuple(r)[:4] for r in run(spark, scratch).collect()]
    model = fit(spark, scratch)
    threshold = (toxicity if run is toxicity.run_toxicity else quality).THRESHOLD
    ids = spark.createDataFrame([(k,) for k, _ in texts], "doc_id long").select("doc_id", held_out()).distinct()
    apart = dict(map(tuple, ids.collect()))
    want = [(k, apart[k], score(model, text)) for k, text in texts]
    assert all(0 <= row[2] <= 1 for row in found)
    for got, expected in zip(sorted(found, key=repr), sorted(want, key=repr), strict=True):
        assert got == (*expected[:2], pytest.approx(expected[2], abs=1e-9), int(expected[2] >= threshold))


@pytest.mark.parametrize("run", [scorer[0] for scorer in SCORERS])
def test_no_labels_and_no_documents(spark, scratch, run):
    write_tables(spark, f"{scratch}/unlabelled", [(1, "some text"), (2, None)], [])
    assert len({r.score for r in run(spark, f"{scratch}/unlabelled").collect()}) == 1
    write_tables(spark, f"{scratch}/empty", [], [(1, 1, 1)])
    assert run(spark, f"{scratch}/empty").collect() == []
