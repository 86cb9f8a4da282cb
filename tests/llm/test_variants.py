"""Spelling variants against a plain comparison of all words."""

import random
import re
from collections import Counter

import pytest

from starmart.llm import variants

from tests.llm.test_operators import ODD, SCHEMA, frame, prose


def one_edit(a, b):
    """Whether one inserted, deleted or replaced code point turns `a` into `b`."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain(counts, times=2):
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    best = {a: min(b, key=lambda x: (-counts[x], x)) for a, b in near.items() if b}
    form = {a: b for a, b in best.items() if counts[b] >= times * counts[a]}
    out = []
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        out.append((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [3, 1024])
def test_variants_match_a_plain_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(variants, "BLOCK_WORDS", block)
    draw = random.Random(5)
    counts = {"".join(draw.choices("abé", k=draw.randint(1, 9))): draw.randint(1, 40) for _ in range(700)}
    counts |= {"color": 50, "colour": 9, "colours": 4, "colourss": 1, "漢字漢字漢": 9, "漢字漢字": 3, "😀abcd": 4, "😀abce": 2, "aaaaaaaaaaaaaaaaaaaa": 1, "aaaaaaaaaaaaaaaaaaa": 3}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = sorted((tuple(x) for x in variants.group(words).collect()), key=str)
    assert found == plain(counts)


def test_words_are_counted_over_whole_texts(spark):
    texts = [*ODD, *["Éclair éclair ÉCLAIR naïve x_yzzzz Straße " + prose(2, 40)] * 3]
    runs = Counter(re.sub("[A-Z]", lambda x: x[0].lower(), x) for text in texts for x in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    found = {x.word: x.n for x in variants.count_words(frame(spark, texts)).collect()}
    assert found == {word: n for word, n in runs.items() if n >= 3 and len(word) >= 5} and "straße" in found


def test_no_words_and_odd_ones(spark):
    assert variants.group(variants.count_words(spark.createDataFrame([], SCHEMA))).count() == 0
    rows = variants.group(spark.createDataFrame([("", 3), (None, 2), ("a", 1)], "word string, n long")).collect()
    assert [x.n_near for x in rows] == [0, 0, 0] and len(rows) == 3
