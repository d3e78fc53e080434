"""Fill-in-the-middle texts against a plain version that handles one text at a time."""

import hashlib
import re

import pytest

from feira.llm import fill_in_middle as fim

#: Texts made up for the test, some with markers or line ends in odd places.
TEXTS = [
    None,
    "",
    "\n",
    "one line",
    "a\nb\nc\n",
    "a\r\n\n\n<P\nb\n<\nS>\n",
    "has a <M> marker\nand two lines",
    "é日\U0001f600\n" * 50 + "end",
    "x" * 400_000 + "\n" + "line\n" * 90_000,
]


def plain_version(doc_id, text, seed=7, changed=100, spm=50):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= changed:
        return len(units), "plain", None, None, text
    low, high = sorted(pick % (len(units) + 1) for pick in h[:2])
    first, middle, last = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    form = "spm" if h[3] % 100 < spm else "psm"
    output = f"<S>{last}<P>{first}<M>{middle}" if form == "spm" else f"<P>{first}<S>{last}<M>{middle}"
    return len(units), form, len(first), len(middle), output


def table(spark):
    rows = [(k, t, "x") for k, t in enumerate(TEXTS * 6)]
    rows += [(None, "null id\nb\nc", "x"), (3, TEXTS[4], "x"), (4, TEXTS[4], "x"), (4, TEXTS[4], "x"), (4, "other\ntext\n", "x")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)


@pytest.mark.parametrize("settings", [{}, {"seed": 1, "changed_percent": 50, "spm_percent": 0}])
def test_texts_equal_the_plain_version(spark, settings):
    rows, docs = table(spark)
    got = sorted(map(tuple, fim.fill_in_middle(docs, **settings).collect()), key=repr)
    values = dict(zip(("seed", "changed", "spm"), settings.values()))
    assert got == sorted(((k, *plain_version(k, t, **values)) for k, t, _ in rows), key=repr)


def test_digests_and_restored_texts(spark):
    rows, docs = table(spark)

    def sha(text):
        return hashlib.sha256((text or "").encode()).hexdigest()

    got = sorted(map(tuple, fim.output_digests(fim.output_pieces(docs)).collect()), key=repr)
    expected = []
    for k, text, _ in rows:
        *facts, output = plain_version(k, text)
        expected.append((k, *facts, sha(output), sha(text)))
    assert got == sorted(expected, key=repr)
    assert {row[2] for row in got} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fim.fill_in_middle(docs).count() == 0
    assert fim.output_digests(fim.output_pieces(docs)).count() == 0
