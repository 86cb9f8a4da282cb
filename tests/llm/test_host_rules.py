"""Host-level quality rules against a plain count of every measure."""

import re

from pyspark.sql import functions as F

from starmart.llm import host_rules

from tests.llm.test_operators import ODD, SCHEMA, WORD, frame, prose


def plain(text):
    """The measures of one text: words, their code points, symbols, repeated lines, words in repeated windows."""
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = {}
    for x in windows:
        counts[x] = counts.get(x, 0) + 1
    covered = {i + k for i, x in enumerate(windows) if counts[x] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_match_a_plain_count(spark):
    part = prose(3, 12)
    texts = [*ODD, f"{part} x {part} y {part}", "a b\n\n \na b\na  b\na b", "# | <b> 5% *", f"{part}\x0b{part}", "a " * 8, "a " * 9, "É é\x00 z " * 30]
    rows = host_rules.measure(frame(spark, texts)).collect()
    found = {x.doc_id: (x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words) for x in rows}
    assert found == {i: plain(x) for i, x in enumerate(texts)}
    assert all(x.base_failed == (x.n_words < 20 or 100 * x.n_repeat_words > 30 * x.n_words) for x in rows)


def test_a_bad_host_has_to_meet_stricter_limits(spark):
    clean, soiled = (prose(i, 60) for i in (1, 2))
    soiled += " #" * 10
    texts = [soiled] * 40 + [clean] * 10 + [soiled] * 2 + [clean] * 48 + [soiled, clean]
    hosts = ["bad"] * 50 + ["good"] * 50 + [None] * 2
    rows = {x.doc_id: x for x in host_rules.judge(frame(spark, texts, hosts)).collect()}
    assert len(rows) == 102
    assert [rows[i].kept for i in range(102)] == [False] * 40 + [True] * 62
    assert rows[0].host_rate > 0.7 and rows[60].host_rate < 0.1
    assert 0.2 < rows[100].host_rate < 0.6  # two documents say little: drawn towards the others' share


def test_prior_follows_how_much_hosts_differ():
    rates = lambda *pairs: (len(pairs), sum(n for n, _ in pairs), sum(k for _, k in pairs), sum(k * k / n for n, k in pairs), sum(n * n for n, _ in pairs))
    assert host_rules.prior(*rates((100, 50), (100, 50)))[0] > 1000
    assert host_rules.prior(*rates((100, 100), (100, 0)))[0] < 1
    assert host_rules.prior(0, 0, 0, 0, 0) == (1.0, 0.0)


def test_no_documents_and_one_host(spark):
    assert host_rules.judge(spark.createDataFrame([], SCHEMA)).count() == 0
    row = host_rules.judge(spark.createDataFrame([(None, None, "xx", None, 1, 1, 1)], SCHEMA)).first()
    assert row.base_failed and not row.kept and row.n_words == 0
    assert host_rules.judge(frame(spark, [prose(1, 30)]).withColumn("host", F.lit(1))).first().kept
