"""Decontamination, pseudonyms, toxicity, quality and the pipeline on small made-up rows."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feira.llm.decontamination import find_benchmark_passages
from feira.llm.quality import fit_quality, score_quality
from feira.llm.toxicity import ToxicityModel, fit_toxicity, fold, score_toxicity

DOCS = "doc_id long, text string, items string, window string"


def docs_of(spark, texts):
    return spark.createDataFrame([(k, t, "a", "b") for k, t in enumerate(texts)], DOCS)


def test_benchmark_windows_must_occur_whole_and_in_order(spark):
    item = "One two three four five six seven eight nine ten eleven twelve"
    texts = [
        f"x {item.upper()}! y",
        "one two, three four five six seven eight nine ten",
        "two one three four five six seven eight nine ten",
        "Émile short item",
        "émile short item",
        None,
        "",
        "short item " * 3 + "Émile short item",
    ]
    items = spark.createDataFrame([(1, item), (2, "Émile Short item"), (3, None), (4, "..."), (10, item)], "item_id long, text string")
    found = {r.id: (r.n_words, r.n_hit, r["items"]) for r in find_benchmark_passages(docs_of(spark, texts), items).collect()}
    assert found == {
        0: (14, 12, ["1", "10"]),
        1: (10, 10, ["1", "10"]),
        2: (10, 0, []),
        3: (3, 3, ["2"]),
        4: (3, 0, []),
        5: (0, 0, []),
        6: (0, 0, []),
        7: (9, 3, ["2"]),
    }
    assert find_benchmark_passages(docs_of(spark, texts), items.limit(0)).where("n_hit > 0").count() == 0


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def test_folding_and_exception_phrases():
    model = ToxicityModel({"idiot": 5.0, "clown": 4.0})
    assert fold("ІD1ÖT, x!") == " idiot x "
    assert model.matches(fold("idiot idiot 1d10t idiotic")) == ["idiot"] * 3
    assert model.matches(fold("A clown fish. The Clown")) == ["clown"]
    assert ToxicityModel({}).score(None) == ToxicityModel({}).score("") < 0.5


def test_terms_outside_exception_phrases_equal_a_plain_version():
    pick = random.Random(1)
    phrases = ("a b", "b c a", "c", "a b c d e")
    model = ToxicityModel(dict.fromkeys(["a", "b", "c d", "e", "d"], 1.0), phrases)
    for _ in range(300):
        text = fold(" ".join(pick.choice("abcde") for _ in range(pick.randrange(25))))
        places = {p: [k for k in range(len(text)) if text.startswith(f" {p} ", k)] for p in (*phrases, *model.weights)}
        spared = [(k, k + len(p)) for p in phrases for k in places[p]]
        expected = [t for t in model.weights for k in places[t] if not any(x <= k and k + len(t) <= y for x, y in spared)]
        assert sorted(model.matches(text)) == sorted(expected)


def test_many_exception_phrases_take_time_in_proportion():
    model = ToxicityModel({"clown": 1.0})
    assert model.matches(fold("clown fish clown " * 100_000)) == ["clown"] * 100_000


def test_capitals_that_look_latin_are_folded():
    assert fold("ВНКМТ АЕОРСУХ") == " bhkmt aeopcyx "
    assert fold("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ cloWΝ") == " abezhikmnoptyx clown "
    # Words of another script fold alike in capitals and small letters.
    assert fold("МОСКВА ΣΥΝΟΛΟ") == fold("москва συνολο")


def test_toxicity_learns_words_not_copied_passages(spark):
    copied = "some unusual passage copied often"
    rows = [(f"you are a blarg n{k} really n{k + 1} {copied}", 1) for k in range(40)]
    rows += [(f"a calm text n{k} about n{k * 7} things", 0) for k in range(200)] + [("", 0)]
    model = fit_toxicity(spark.createDataFrame(rows, "text string, label int"))
    assert "blarg" in model.weights and "unusual" not in model.weights
    scores = [r.score for r in score_toxicity(docs_of(spark, ["What a BL4RG he is", copied, None]), model).orderBy("id").collect()]
    assert scores[0] > 0.5 > max(scores[1:])
    assert fit_toxicity(spark.createDataFrame([], "text string, label int")).weights == {}


def test_quality_separates_and_handles_missing_classes(spark):
    good = [f"Sentence number {k} says that word{k} and thing{k * 3} differ from term{k * 5}." for k in range(60)]
    bad = [f"word{k} " * 60 for k in range(60)]
    sample = spark.createDataFrame([*((t, 1) for t in good), *((t, 0) for t in bad)], "text string, label int")
    scored = score_quality(docs_of(spark, [good[0] + " More.", "again " * 40, None]), fit_quality(sample))
    scores = [r.score for r in scored.orderBy("id").collect()]
    assert scores[0] > 0.5 > scores[1] and 0 <= scores[2] <= 1
    only = score_quality(docs_of(spark, ["x"]), fit_quality(sample.where("label = 1"))).first()
    assert only.score == 1.0


def test_one_of_repeated_rows_stays(spark):
    rows = [(1, "the same words in both rows"), (1, "the same words in both rows"), (2, "something else"), (None, "x y"), (None, "x y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(set(rows), key=repr)


def test_pipeline_stages(spark):
    root = os.environ.get("TEST_DATA_DIR")
    if not root or not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("needs sample tables and tokenizer files")
    folder = f"{root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("keep", F.lit(1))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns
        assert stage(spark, docs.limit(0), folder).count() == 0
        docs = after
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.count() == docs.count() > 0 and tokens.where("NOT round_trip").count() == 0
