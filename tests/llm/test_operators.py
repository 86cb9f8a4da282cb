"""Each corpus operator on small tables made up for the test, odd rows included."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.llm import (
    decontaminate,
    jaccard_join,
    jobs,
    katz,
    language,
    mixing,
    pseudonyms,
    quality,
    sentence_spans,
    simhash,
    tokens,
    warc,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `count` long, place int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, words: int, letters: str = "abcdefgh") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(words))


def frame(spark, texts, sources=None):
    """Documents with extra columns whose names the operators might use themselves."""
    rows = [(i, x, "xx", sources[i] if sources else f"s{i % 3}", 7, 7, 7) for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \n\t ", "one", prose(1, 30), prose(1, 30), "word " * 3000, "x" * 300_000, "é ü ñ 漢字 😀"]


def test_words_match_a_plain_split():
    texts = ["", "Ab  cd\n e", None, "x" * (1 << 19) + " y " + "z" * 700_000, " q", "é\x0bü"]
    words = tokens.split_words(pa.array(texts))
    for i, text in enumerate(texts):
        held = range(words.bounds[i], words.bounds[i + 1])
        assert [bytes(words.data[words.starts[k] : words.ends[k]]).decode() for k in held] == WORD.findall(text or "")
    same = tokens.split_words(pa.array(["AB ab aB", "ab"]))
    assert len(set(same.hashes.tolist())) == 1


def test_edited_texts_and_fingerprints(spark):
    found = {x.doc_id: x for x in simhash.half_replaced(frame(spark, ODD)).collect()}
    texts = [x or "" for x in ODD]
    for i, text in enumerate(texts):
        half = len(text) // 2
        edited = text[: len(text) - half] + texts[(i + 1) % len(texts)][:half]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i].n_chars == len(text)
    assert found[4].fingerprint == found[5].fingerprint and found[4].near_next == 1
    assert found[0].fingerprint == "0" * 16


def test_radius_search_finds_every_pair(spark):
    draw = random.Random(2)
    base = [draw.getrandbits(63) for _ in range(20)]
    values = base + [x ^ sum(1 << b for b in draw.sample(range(63), n)) for x in base for n in (1, 3, 4)]
    table = spark.createDataFrame([(x,) for x in [*values, values[0]]] + [(None,)], "fingerprint long")
    found = {(x.query, x.fingerprint) for x in simhash.within_radius(table, table).collect()}
    assert found == {(a, b) for a in values for b in values if (a ^ b).bit_count() <= 3}


def test_sources_reach_their_targets(spark):
    texts = [*ODD, *[prose(i, 50 + i) for i in range(60)]]
    sources = [None if i % 5 == 4 else f"s{i % 5}" for i in range(len(texts))]
    known, _ = mixing.mix(frame(spark, texts, sources))
    assert known.count() == len(texts)
    rows = mixing.words_taken(frame(spark, texts, sources)).collect()
    by_target = {}
    for row in rows:
        assert row["size"] == len(WORD.findall(texts[row.doc_id] or "")) and row.taken <= 2 * row["size"]
        by_target.setdefault((row.source_size, row.target), []).append(row.taken)
    assert all(abs(sum(x) - target) <= 1 for (_, target), x in by_target.items())
    again = mixing.words_taken(frame(spark, texts, sources)).collect()
    assert sorted(rows) == sorted(again)


def test_the_mix_holds_the_words_it_takes(spark):
    texts = [*ODD, *[f" {prose(i, 50 + i)}\n" for i in range(60)]]
    documents = frame(spark, texts, ["b" if i % 4 else "a" for i in range(len(texts))])
    taken = {x.doc_id: x.taken for x in mixing.words_taken(documents).collect()}
    rows = mixing.mixed_documents(documents).collect()
    held = dict.fromkeys(taken, 0)
    for row in rows:
        assert texts[row.doc_id].startswith(row.text) and len(WORD.findall(row.text)) == row.words > 0
        held[row.doc_id] += row.words
    assert held == taken and 0 in taken.values()
    assert len({(x.doc_id, x["pass"]) for x in rows}) == len(rows) > len({x.doc_id for x in rows})
    assert any(x.text != texts[x.doc_id] for x in rows)


def test_targets_share_what_full_sources_leave():
    assert mixing.targets({"a": 10, "b": 100, None: 100}) == {"a": 20.0, "b": pytest.approx(295 * 2 / 3), None: pytest.approx(295 / 3)}


def test_backoff_model_sums_to_one(spark):
    documents = frame(spark, ["a b a b a c", "a b c c", None, "b a b a", "a c a b"])
    words, pairs, total, distinct = katz.fit(documents)
    words, gains = words.collect(), {x.key: x.gain for x in pairs.collect()}
    assert total == 6 + 4 + 4 + 4 + 5 and distinct == 4
    for before in words:
        mix = lambda x: tokens.mix(pa.array([x]).to_numpy().view("uint64"))
        chance = 10 ** (before.backoff + katz.np.log10(1 / (total + distinct + 1)))
        for after in words:
            first = pa.array([before.key]).to_numpy().view("uint64")
            key = int(tokens.mix(first * katz.np.uint64(3) + mix(after.key)).view("int64")[0])
            chance += 10 ** (before.backoff + after.unigram + gains.get(key, 0.0))
        assert chance == pytest.approx(1)


def test_scores_of_odd_texts(spark):
    rows = {x.doc_id: x for x in katz.score(frame(spark, ODD), F.col("doc_id") != 5).collect()}
    assert len(rows) == len(ODD) and rows[0].n_tokens == 1 and rows[6].n_tokens == 3001
    assert rows[5].score > rows[5].base_score


def test_templates_catch_other_values_but_not_inconsistent_ones(spark):
    asked = "Alice buys 3 kg of ripe apples and gives Bob half of the 12 apples she had. How many does Alice keep?"
    texts = [
        *ODD,
        asked,
        "So: Carla buys 7 lb of ripe apples and gives Dan half of the 40 apples she had. How many does Carla keep? Yes.",
        "Carla buys 7 kg of ripe apples and gives Dan half of the 40 apples she had. How many does Eve keep?",
        "We saw a tiny thing of six men.",
    ]
    items = spark.createDataFrame([(1, asked), (2, "a tiny thing of six"), (3, None), (4, "")], "item_id long, text string")
    found = {(x.doc_id - len(ODD), x.item_id, x.same_values) for x in decontaminate.leaks(frame(spark, texts), items).collect()}
    assert found == {(0, 1, True), (1, 1, False), (3, 2, True)}
    kept = decontaminate.remove_leaked(frame(spark, texts), items)
    assert kept.count() == len(texts) - 3 and set(kept.columns) == set(frame(spark, texts).columns)


def test_questions_are_found_with_words_put_in_or_changed(spark):
    # All questions are made up.
    asked = "On monday morning Alice buys three bags of ripe apples at the old market and then walks slowly home along the river."
    short = "Why does warm air rise over the open sea at night in late summer?"
    brief = "why do cats always land on their feet"
    texts = [
        asked.replace("Alice", "Mary Ann"),
        asked.replace("bags of", "bags full of"),
        short.replace("open", "cold"),
        brief.replace("always", "mostly"),
        "Tell me: define osmosis briefly. Thanks",
        "We talk of ripe apples at the old market and of warm air over the land",
        f"Hello {asked} Yes",
    ]
    items = spark.createDataFrame(enumerate([asked, short, brief, "define osmosis briefly."]), "item_id long, text string")
    found = {(x.doc_id, x.item_id) for x in decontaminate.leaks(frame(spark, texts), items).collect()}
    assert found == {(0, 0), (1, 0), (2, 1), (3, 2), (4, 3), (6, 0)}


def test_quality_of_held_out_texts(spark):
    texts = [prose(i, 40) + (" click here!!! $$$ win" * 5 if i % 2 else "") for i in range(200)] + ODD
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(0, 150)], "doc_id long, quality int")
    model = quality.train(frame(spark, texts), labels)
    scores = [x[1] for x in sorted(frame(spark, texts).select("doc_id", quality.score(F.col("text"), model)).collect())]
    assert all(0 <= x <= 1 for x in scores)
    assert min(scores[150:200:2]) > 0.5 > max(scores[151:200:2])
    nothing = quality.train(frame(spark, texts), labels.limit(0))
    assert frame(spark, ODD).select(quality.score(F.col("text"), nothing)).distinct().count() == 1


def test_languages_of_texts_and_switched_passages(spark):
    letters = {"aa": "abcdef", "zz": "uvwxyz"}
    rows = [(prose(i, 60, letters[x]), x) for i in range(40) for x in letters] + [(None, "aa"), ("text", None)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    texts = [prose(900, 50, "abcdef"), prose(901, 50, "uvwxyz"), None, "", "12 34!"]
    found = frame(spark, texts).select("doc_id", language.detect(F.col("text"), model).alias("x")).orderBy("doc_id").collect()
    assert [x.x.lang for x in found] == ["aa", "zz", "und", "und", "und"]
    switched = tokens.split_words(pa.array([prose(5, 20, "abcdef") + " " + prose(6, 20, "uvwxyz")]))
    assert model.word_chances(switched).argmax(1).tolist() == [0] * 20 + [1] * 20


def test_repeated_passages_go_but_their_first_place_stays(spark):
    passage = ". ".join(prose(i, 12) for i in range(50, 56)) + "."
    texts = [*ODD, f"{prose(60, 30)}. {passage} {prose(61, 30)}.", f"{prose(62, 30)}. {passage} {prose(63, 30)}."]
    rows = {x.doc_id: x for x in sentence_spans.deduplicate(frame(spark, texts)).collect()}
    assert len(rows) == len(texts) and rows[9].text == texts[9] and rows[9].removed_words == 0
    assert rows[10].removed_words == 72 and WORD.findall(rows[10].text) == WORD.findall(texts[10].replace(passage, ""))
    assert rows[0].text is None and rows[5].text == "" and rows[4].text == texts[4]


def test_repeated_passages_go_to_their_last_sentence(spark):
    # After a long sentence, and where the last sentences are short.
    passages = [f"{prose(70, 45)}. {prose(71, 12)}.", f"{prose(72, 30)}. {prose(74, 3)}. {prose(75, 4)}."]
    texts = [f"{prose(80 + i, 30)}. {passages[i % 2]} {prose(90 + i, 30)}." for i in range(4)]
    rows = {x.doc_id: x for x in sentence_spans.deduplicate(frame(spark, texts).coalesce(1)).collect()}
    assert [rows[i].removed_words for i in range(4)] == [0, 0, 57, 37]


@pytest.mark.parametrize("partitions", [1, 12])
def test_repeats_do_not_depend_on_partitions(spark, partitions):
    single, closing = f"{prose(100, 25)}.", f"{prose(101, 30)}."
    texts = [single, f"{prose(102, 30)}. {closing}", single, f"{prose(103, 30)}. {closing}", "too short.", "too short.", prose(104, 50)]
    rows = {x.doc_id: x for x in sentence_spans.deduplicate(frame(spark, texts).repartition(partitions, "doc_id")).collect()}
    assert [rows[i].removed_words for i in range(len(texts))] == [0, 0, 25, 30, 0, 0, 0]


def test_archives_return_every_payload(spark, tmp_path):
    payloads = ["é" * 40_000, None, "a WARC/1.0\r\nb\r\n\r\nWARC/1.0\r\n", "é" * 40_000, "", "\r\n\r\n", "z" * 999, "z" * 999]
    pages = spark.createDataFrame([(i, "u", x) for i, x in enumerate(payloads)], "page_id long, url string, html string")
    warc.write(pages, str(tmp_path / "archives"))
    rows = {x.record: x for x in warc.read_records(spark, str(tmp_path / "archives")).collect()}
    assert len(rows) == len(payloads)
    for i, payload in enumerate(payloads):
        data, row = (payload or "").encode(), rows[f"<urn:page:{i}>"]
        assert (row.bytes, row.digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (row.type, row.refers_to) == (("revisit", "<urn:page:3>") if i == 0 else ("response", None))


def edited(text: str, seed: int, changes: int) -> str:
    words, draw = text.split(), random.Random(seed)
    for at in draw.sample(range(len(words)), changes):
        words[at] = f"new{draw.random()}"
    return " ".join(words)


def test_near_copy_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 5)  # large groups are compared block by block
    base = [prose(i, 120) for i in range(4)]
    texts = [*ODD, *base, *[edited(base[i % 4], i, i % 9) for i in range(60)], "a b", "A b", "a b c"]
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
            low, high = sorted((group[a], group[b]))
            group = [low if x == high else x for x in group]
    found = jaccard_join.groups(frame(spark, texts), size=4, percent=85).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in found} == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_pseudonyms_keep_form_and_links(spark):
    # All personal data here is made up.
    text = "call +1 (017) 555-7713 or 4111 1111 1111 1111, ip 97.51.17.173, born 1980-02-29, a.b@mail.example, token = \"04dbebab91ab\""
    texts = [*ODD, text, "again 97.51.17.173 and 1980-02-29", "no such 999.1.1.1 or 2024-13-01"]
    rows = {x.doc_id: x for x in pseudonyms.pseudonymise(frame(spark, texts), "key").collect()}
    assert [rows[i].text for i in range(len(ODD))] == ODD and rows[11].text == texts[11]
    new = rows[9].text
    assert re.sub(r"\d", "0", new.split(", a")[0]).startswith("call +0 (000) 000-0000 or 0000 0000 0000 0000, ip ")
    card = [int(x) for x in re.sub(r"\D", "", new.split(" or ")[1].split(",")[0])]
    assert sum(card[-1::-2]) + sum(sum(divmod(2 * x, 10)) for x in card[-2::-2]) in range(0, 200, 10)
    for old in ("555-7713", "4111 1111", "97.51.17.173", "1980-02-29", "a.b@", "04dbebab91ab"):
        assert old not in new
    address, day = re.search(r"ip (\S+),", new)[1], re.search(r"born (\S+),", new)[1]
    assert rows[10].text == f"again {address} and {day}"


def test_permutation_is_one_to_one_and_goes_back(spark):
    size = [F.lit(x).cast("long") for x in (40, 25)]
    there = spark.range(1000).select("id", pseudonyms.permute(F.col("id"), *size, "key").alias("new"))
    both = there.select("id", "new", pseudonyms.permute(F.col("new"), *size, "key", back=True).alias("old")).collect()
    assert {x.new for x in both} == set(range(1000)) and all(x.id == x.old for x in both)


def test_empty_tables(spark):
    none = frame(spark, []).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    results = [
        simhash.half_replaced(none),
        mixing.words_taken(none),
        katz.score(none, F.lit(True)),
        decontaminate.leaks(none, items),
        none.select(language.detect(F.col("text"), language.train(none))),
        sentence_spans.deduplicate(none),
        jaccard_join.groups(none),
        pseudonyms.pseudonymise(none, "key"),
    ]
    assert all(x.isEmpty() for x in results)


def test_columns_of_any_name_and_repeated_rows(spark):
    texts = [prose(1, 60), prose(2, 60), prose(1, 60), None, "", prose(3, 60)]
    rows = [(i, x, "web", 7, "a", 1.5, "b") for i, x in enumerate(texts)]
    columns = "doc_id long, text string, source string, words long, spans string, removed_words double, _size string"
    documents = spark.createDataFrame(rows + rows[1:2], columns)
    kept = jaccard_join.keep_first(documents).collect()
    assert sorted(r["doc_id"] for r in kept) == [0, 1, 3, 4, 5] and all(r["words"] == 7 for r in kept)
    documents = spark.createDataFrame(rows, columns)
    mixed = mixing.mixed_documents(documents).collect()
    assert {r["doc_id"] for r in mixed} <= {0, 1, 2, 5} and all(r["_size"] == "b" and r["words"] <= 60 for r in mixed)
    cut = {r["doc_id"]: r for r in sentence_spans.deduplicate(documents).collect()}
    assert len(cut) == len(texts) and cut[2]["removed_words"] == 60 and cut[0]["text"] == texts[0] and cut[0]["spans"] == "a"


def test_the_default_key_is_secret(spark):
    assert jobs.pseudonym_key(spark) != jobs.pseudonym_key(spark)
