"""Mined phrases against a plain count over all texts."""

import random
import re
from collections import Counter

import pytest

from starmart.llm import collocations

from tests.llm.test_operators import ODD, SCHEMA, prose


def plain(rows, least, top, absorbed=100):
    """(lang, text) pairs to the expected result, by counting every phrase."""
    found = {}
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 6):
                found.setdefault(lang or "und", Counter()).update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in found.items():
        n = sum(x for phrase, x in counts.items() if len(phrase) == 1)
        candidates = {phrase: a for phrase, a in counts.items() if len(phrase) > 1 and a >= least}
        inside = lambda x, y: len(y) > len(x) and any(y[i : i + len(x)] == x for i in range(len(y)))
        scored = []
        for phrase, a in candidates.items():
            if any(inside(phrase, y) and 100 * b >= absorbed * a for y, b in candidates.items()):
                continue
            cuts = [(counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, l, r = min((1000 * a * n // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(out)


def frame(spark, rows):
    return spark.createDataFrame([(i, text, lang, "s", 1, 1, 1) for i, (lang, text) in enumerate(rows)], SCHEMA)


@pytest.mark.parametrize("top", [5, 2000])
def test_phrases_match_a_plain_count(spark, top):
    draw = random.Random(4)
    words = ["the", "The", "a", "of", "été", "漢字", "x-y", "(b)", "c\x0bd", "e\tf", "g  h", "i.", "j,k", "new", "york"]
    texts = [" ".join(draw.choices(words, weights=range(1, 16), k=draw.randint(0, 90))) for _ in range(80)]
    passage = prose(8, 70, "abc")
    rows = [(draw.choice(["en", "fr", None, "und"]), x) for x in texts + [f"{x} {passage}" for x in texts[:30]] + ODD]
    found = sorted(tuple(x) for x in collocations.mine(frame(spark, rows), least=4, top=top).collect())
    assert found == plain(rows, 4, top) and found


def test_chunks_own_every_word_once(spark):
    texts = [prose(i, 200) for i in range(20)] * 3
    rows = collocations.parse(frame(spark, [("en", x) for x in texts])).collect()
    assert sum(x.owned * x.times for x in rows) == sum(len(x.split()) for x in texts)
    assert all(x.times % 3 == 0 for x in rows) and max(len(x.chunk.split()) - x.owned for x in rows) == 4


def test_scores_pass_sixty_four_bits(spark):
    """Counts as of a very large corpus, taken from a table of chunks made up for the test."""
    chunks = spark.createDataFrame([("en", "a b", 2, 3 * 10**13), ("en", "a c", 2, 10**9)], "lang string, chunk string, owned long, times long")
    found = {x.phrase: x.times for x in collocations.frequent_phrases(chunks, 100).collect()}
    assert found == {"a": 3 * 10**13 + 10**9, "b": 3 * 10**13, "c": 10**9, "a b": 3 * 10**13, "a c": 10**9}


def test_no_documents(spark):
    assert collocations.mine(spark.createDataFrame([], SCHEMA)).count() == 0
