"""Rows without an id, ids beyond the exact range of floats, clashing columns and long texts."""

import zlib

import numpy as np
import pytest
from corpus_pipeline import STAGES, known_language
from tokenizers import Tokenizer

from panelkit.llm import decontamination, languages, main_text, packing, similar_texts, tokens

BIG = 2**53 + 1
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, first string"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, lang, None, None, "kept", "kept") for i, text, lang in rows], SCHEMA)


def test_packed_pieces_are_the_tokens_of_their_documents(spark):
    texts = {BIG: "a river and a stone " * 400, BIG + 1: "", None: "one more", 7: None, 8: "word " * 63, 9: "x" * 90_000}
    docs = documents(spark, [(i, text, None) for i, text in texts.items()])
    library = Tokenizer.from_file(tokens.vocabulary_path())
    want = []
    for i, text in texts.items():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        edges = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]
        want += [(i, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
    got = packing.pack_documents(docs, tokens.vocabulary_path(), limit=64, group_size=100).collect()
    assert sorted(((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got), key=str) == sorted(want, key=str)


def test_groups_are_named_by_their_smallest_id(spark):
    text = "one two three four five six"
    docs = documents(spark, [(None, text, None), (BIG, text, None), (BIG + 1, text, None), (None, "something else", None)])
    got = similar_texts.similar_groups(docs).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in got if r.component_id) == [(str(BIG), BIG), (str(BIG + 1), BIG), ("None", BIG)]
    assert sum(r.stays for r in got) == 2


def test_rare_languages_keep_their_words(spark):
    rows = [("the river and the stone " * 5000, "en"), ("der fluss und die steine", "de")]
    model = languages.learn_languages(spark.createDataFrame(rows, "text string, lang string"), least_share=1e-3)
    assert {"fluss", "steine", "river"} <= set(model.words)


def test_language_stage_labels_documents_and_drops_what_it_cannot_tell(spark, sf0001):
    taught = [(1, "the thing is with the other", "en"), (2, "der mann und die frau ist nicht", "de")]
    docs = documents(spark, [*taught, (BIG, "die frau und der mann", None), (None, "with the thing", None), (5, "12 !?", "en"), (6, None, "en")])
    got = known_language(spark, docs, sf0001)
    assert got.columns == docs.columns
    assert {(r.doc_id, r.lang, r.score) for r in got.collect()} == {(1, "en", "kept"), (2, "de", "kept"), (BIG, "de", "kept"), (None, "en", "kept")}
    assert known_language(spark, docs, sf0001, least_score=1.01).count() == 0


@pytest.mark.parametrize("stage", [s for _, s in STAGES[:-1]], ids=[n for n, _ in STAGES[:-1]])
def test_stages_keep_all_columns(spark, sf0001, stage):
    docs = documents(spark, [(BIG, "the thing is with the other one", "en"), (None, "of the stone and the river", "en")])
    assert sorted(map(str, stage(spark, docs, sf0001).collect())) == sorted(map(str, docs.collect()))


def test_benchmark_search_equals_a_search_of_all_passages(spark):
    numbers = np.random.default_rng(5)
    known = np.array(["".join(numbers.choice(list("abcdefgh"), 4)) for _ in range(600)])
    items = [numbers.choice(known, 30) for _ in range(90)]
    made = []
    for i in range(120):
        item = items[i % 90].copy()
        changed = numbers.choice(30, i % 20, replace=False)
        item[changed] = "changed"
        made.append(" ".join([*numbers.choice(known, i), *item, *numbers.choice(known, 50)]))
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    got = {r.doc_id: r.item_ids for r in decontamination.contaminated(documents(spark, [(i, t, None) for i, t in enumerate(made)]), benchmark).collect()}
    want = {}
    for i, text in enumerate(made):
        words = text.split()
        number = {w: n for n, w in enumerate(dict.fromkeys([*words, *known]))}
        coded = np.array([number[w] for w in words])
        passages = [coded[at : at + 2 * decontamination.STRIDE] for at in range(0, len(coded), decontamination.STRIDE)]
        for k, item in enumerate(items):
            asked = np.array([number.get(w, -1) for w in item])
            if max(decontamination.common_subsequence(asked, p) for p in passages) >= decontamination.COPIED * len(item):
                want.setdefault(i, []).append(k)
    assert len(want) > 40 and got == want


LONG = "A long paragraph has many words in a row and tells the story of a river to its end."
SHAPES = {
    "ends with the article": (f"<nav><a>x</a></nav><article><h1>T</h1><p>{LONG}</p><p>Last.</p></article>", f"T\n{LONG}\nLast."),
    "one paragraph": ("<p>Hello there</p>", "Hello there"),
    "plain elements": (f"<div><a>Home</a> <a>News</a> <a>Us</a></div><div>Title</div><div>{LONG}</div><div>{LONG}</div><div>All rights reserved</div>", f"Title\n{LONG}\n{LONG}"),
    "classes of state": (f"<body class='has-sidebar nav-open'><div class=has-sidebar><article class=no-comments><p>{LONG}</p><section id=related-work><p>Others.</p></section></article></div></body>", f"{LONG}\nOthers."),
    "compound names": (f"<article><p>{LONG}</p><div class=post-comments><p>{LONG}</p></div></article><div id=siteFooter>{LONG}</div>", LONG),
    "open button": (f"<button>Menu<article><p>{LONG}</p></article>", LONG),
    "button with a block": (f"<div><button><div>Menu</div></button></div><p>{LONG}</p>", LONG),
}


@pytest.mark.parametrize("page, text", SHAPES.values(), ids=SHAPES)
def test_main_text_of_page_shapes(page, text):
    assert main_text.main_text(page, main_text.learn_tree(main_text.example_pages())) == text
