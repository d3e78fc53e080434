"""Benchmark passages against a version that looks at every window of every text."""

import random
import re

import pytest

from feira.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_version(texts, items, size):
    windows = {}
    for item, text in items:
        words = words_of(text)
        for k in range(max(1, len(words) - size + 1) if words else 0):
            windows.setdefault(tuple(words[k : k + size]), set()).add(str(item))
    out = []
    for doc, text in texts:
        words, hit, found = words_of(text), set(), set()
        for length in {len(w) for w in windows}:
            for k in range(len(words) - length + 1):
                if members := windows.get(tuple(words[k : k + length])):
                    hit.update(range(k, k + length))
                    found |= members
        out.append((doc, len(words), len(hit), sorted(found)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("per_slice", [250_000, 7])
def test_random_texts_equal_the_plain_version(spark, monkeypatch, per_slice):
    monkeypatch.setattr(decontamination, "WINDOWS_PER_SLICE", per_slice)
    pick = random.Random(per_slice)

    def made_up(most):
        return "".join(pick.choice(["a", "B", "É", "é", "x1", "KK"]) + pick.choice([" ", "-", "\n ", ".. "]) for _ in range(pick.randrange(most)))

    texts = [(k % 70, made_up(120)) for k in range(80)] + [(1, "..a b"), (2, " "), (3, ""), (3, None), (None, "a B a"), (5, "same a B"), (5, "same a B")]
    texts.append((90, "é a " * 30_000))
    items = [(k, made_up(9)) for k in range(12)] + [(20, None), (21, "!"), (20, "a b a b a")]
    found = decontamination.find_benchmark_passages(
        spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), size=4
    )
    assert sorted(map(tuple, found.collect()), key=repr) == plain_version(texts, items, 4)


def test_matching_splits_each_text_once(spark):
    docs = spark.createDataFrame([(1, 2, "a b")], "id long, mark long, text string")
    keyed = spark.createDataFrame([("a b", 2, "a", 0)], "window string, length int, key string, place int")
    plan = decontamination._occurrences(docs, keyed)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert decontamination.find_benchmark_passages(docs.limit(0), items).count() == 0
    assert [tuple(r) for r in decontamination.find_benchmark_passages(docs, items.limit(0)).collect()] == [(1, 3, 0, [])]
