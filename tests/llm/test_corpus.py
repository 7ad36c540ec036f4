"""Corpus operators against brute-force versions, on small tables with odd rows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from corpus_pipeline import STAGES
from tokenizers import Tokenizer

from panelkit.llm import decontamination, exact_dedup, languages, licenses, main_text, packing, secrets, similar_texts, tokens

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    """Rows numbered from 0, then a repeated row and one without an id."""
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, texts[0], None, None, None)] if rows else [], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = [a + b for a in "the of and stone river he'll 42 É über 日本".split() for b in ("", "s", "ing", ",")]
    made = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(40)]
    near = [made[5] + " more", made[5] + " other", made[7], made[7]]
    return [None, "", " \n ", "x<|endoftext|>y", "a" * 3000, *made, *near]


def test_token_counts_equal_the_library(spark, texts):
    library = Tokenizer.from_file(tokens.vocabulary_path())
    docs = documents(spark, texts)
    want = sorted(len(library.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect())
    assert sorted(r.n_tokens for r in tokens.count_tokens(docs, tokens.vocabulary_path()).collect()) == want


def test_packing_is_gapless_and_whole(spark, texts):
    docs = documents(spark, texts)
    got = packing.pack_documents(docs, tokens.vocabulary_path(), limit=64, group_size=50).toPandas()
    counts = tokens.count_tokens(docs, tokens.vocabulary_path()).toPandas()
    assert got["length"].sum() == (counts["n_tokens"] + 1).sum()
    for _, held in got.sort_values("offset").groupby("sequence_id"):
        ends = held["length"].cumsum()
        assert ends.max() <= 64 and (held["offset"] == ends - held["length"]).all()


def test_local_search_reaches_the_fewest_sequences():
    sizes = np.array([6, 5, 5, 4, 4, 3, 3] * 20)
    where = packing.pack(sizes, 10)
    assert np.bincount(where, weights=sizes).max() <= 10 and len(set(where)) == sizes.sum() // 10


@pytest.mark.parametrize("heavy", [1, 1000])
def test_exact_duplicates(spark, texts, heavy):
    docs = documents(spark, texts)
    got = exact_dedup.duplicate_groups(docs, heavy).collect()
    sizes = Counter(r.text or "" for r in docs.collect())
    assert sorted(r.group_size for r in got) == sorted(n for n in sizes.values() for _ in range(n))
    assert sum(r.kept for r in got) == len(sizes) == exact_dedup.drop_duplicates(docs, heavy).count()


@pytest.mark.parametrize("block_size", [2, 4096])
def test_similar_groups(spark, texts, block_size):
    got = {r.doc_id: r.component_id for r in similar_texts.similar_groups(documents(spark, texts), 3, 80, block_size).collect()}
    sets = {}
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[at : at + 3]) for at in range(max(1, len(found) - 2))} if found else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: got[i] for i in group} == group


def test_languages_on_unseen_words(spark):
    rows = [("the thing is with the other", "en"), ("der mann und die frau ist nicht", "de"), (None, "en"), ("x", None)]
    model = languages.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    asked = documents(spark, ["the others", "die frauen", None, "12 !?"])
    got = {r.doc_id: r.lang_pred for r in languages.identify_languages(asked, model, ["doc_id"]).collect()}
    assert [got[i] for i in range(4)] == ["en", "de", "und", "und"]


def test_benchmark_passages(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    items = [" ".join(word() for _ in range(20)) for _ in range(5)]
    filler = [" ".join(word() for _ in range(100)) for _ in range(20)]
    changed = items[1].split()
    changed[3] = "changed"
    made = [*filler, filler[0] + " " + items[0].upper() + " " + filler[1], " ".join(changed), None, ""]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id long, text string")
    for block in (2, 2000):
        got = {r.doc_id: r.item_ids for r in decontamination.contaminated(documents(spark, made), benchmark, block=block).collect()}
        assert got == {20: [0], 21: [1]}


def test_longest_common_subsequence():
    assert decontamination.common_subsequence(np.array([1, 2, 3, 2]), np.array([2, 9, 3, 1, 2])) == 3


def test_main_text(spark):
    page = "<nav><a href=a>Menu</a></nav><article><h1>A &amp; B</h1><p>One\n  two<p>x</article><div class=comments>No!</div>"
    pages = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, None, "")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert got == {1: "A & B\nOne two\nx", 2: "", 3: ""}


def test_licenses(spark):
    made = ["Words.\nReleased under the MIT License.", "the mit license is under review", None, "Licensed under the Apache License, Version 2.0."]
    got = {r.doc_id: r.licenses for r in licenses.find_licenses(documents(spark, made)).collect()}
    assert got == {0: ["MIT"], 3: ["Apache-2.0"], None: ["MIT"]}


def test_every_changed_notice_that_holds_enough_is_found(spark):
    notices = [(name, notice.lower().split()) for name, _, notice in licenses.TEMPLATES]
    made, want = ["no notice"], {}
    for name, words in notices:
        shingles = {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        for changed in range(len(words)):
            text = [*words[:changed], "changed", *words[changed + 1 :]]
            if len(shingles & {tuple(text[i : i + 5]) for i in range(len(text) - 4)}) >= 0.8 * len(shingles):
                want[len(made)] = [name]
            made.append("some words before " + " ".join(text) + " and after")
    got = {r.doc_id: r.licenses for r in licenses.find_licenses(documents(spark, made)).collect()}
    assert len(want) > 40 and got == want


def test_secrets(spark):
    # Invented values: nothing here is a real credential.
    good = [('token = "', hashlib.sha1(bytes([i])).hexdigest(), 1) for i in range(40)]
    bad = [("see ", f"/home/someone/file{i}.txt", 0) for i in range(40)]
    labelled = spark.createDataFrame([*good, *bad], "before string, value string, secret int")
    made = ['my token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"', "see /home/someone/other9.txt", None, ""]
    got = secrets.find_secrets(documents(spark, made), labelled).collect()
    assert {r.doc_id for r in got} == {0, None}


@pytest.mark.parametrize("stage", [s for _, s in STAGES], ids=[n for n, _ in STAGES])
def test_stages_on_empty_tables(spark, sf0001, stage):
    assert stage(spark, documents(spark, []), sf0001).count() == 0


def test_unseen_words_score_like_a_plain_loop():
    letters = {1: ["a", "b", "é", "<"], 2: ["ab", "<a", "b>"], 3: ["abé", "<ab"]}
    numbers = np.random.default_rng(3)
    plain, grams = {}, []
    for size, known in letters.items():
        scores = numbers.normal(size=(len(known), 2))
        plain |= dict(zip(known, scores))
        keys = np.array([sum(ord(c) << 21 * (size - 1 - i) for i, c in enumerate(gram)) for gram in known], np.uint64)
        order = np.argsort(keys)
        grams.append((keys[order], scores[order]))
    words = ["abé", "ab", "xb", "ééé", "x", "𝔞b", "abab"]
    expected = []
    for word in words:
        text = f"<{word}>"
        for size in (3, 2, 1):
            found = [plain[text[i : i + size]] for i in range(len(text) - size + 1) if text[i : i + size] in plain]
            if found:
                break
        expected.append(np.mean(found, axis=0) if found else np.zeros(2))
    model = languages.LanguageModel(["one", "two"], {}, np.zeros((0, 2)), grams)
    assert np.allclose(languages.back_off(model, words), expected)
    assert languages.judge(model, ["", "12 ½"]) == (["und", "und"], [0.0, 0.0])
