"""Token alignment against a plain version that compares all tokens of a text."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from panelkit.llm import alignment
from panelkit.llm.tokens import _byte_letters, vocabulary_path

SCHEMA = "doc_id long, text string, n_a string, block int"


@pytest.fixture(scope="module")
def paths():
    return vocabulary_path(), vocabulary_path(alignment.OTHER_VOCABULARY)


def plain_alignment(texts, paths):
    """Per text: n_a, n_b, n_groups, n_links, n_best, count_sum, groups."""
    library = Tokenizer.from_file(paths[0])
    library.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    byte_of = {c: b for b, c in _byte_letters().items()}
    found, held = [], defaultdict(set)
    for number, text in enumerate(texts):
        want = (" " + (text or "")).encode()
        a = [(i, bytes(byte_of[c] for c in library.id_to_token(i))) for i in library.encode(want.decode(), add_special_tokens=False).ids]
        b = []
        for i in model.encode(text or ""):
            piece = model.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()))
        groups = []
        if text and b"".join(x for _, x in a) == want == b"".join(x for _, x in b):
            left, right, at_a, at_b = [], [], 0, 0
            while a or b:
                if at_a <= at_b and a:
                    left.append(a[0][0])
                    at_a += len(a.pop(0)[1])
                else:
                    right.append(b[0][0])
                    at_b += len(b.pop(0)[1])
                if at_a == at_b:
                    groups.append((left, right))
                    left, right = [], []
        links = Counter((x, y) for left, right in groups for x in left for y in right)
        for pair in links:
            held[pair].add(number)
        found.append((groups, links))
    highest = defaultdict(int)
    for (x, _), docs in held.items():
        highest[x] = max(highest[x], len(docs))
    out = []
    for groups, links in found:
        best = sum(n for pair, n in links.items() if len(held[pair]) == highest[pair[0]])
        total = sum(n * len(held[pair]) for pair, n in links.items())
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        out.append((sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), links.total(), best, total, written))
    return out


@pytest.mark.parametrize("links_in_block", [alignment.LINKS_IN_BLOCK, 50])
def test_alignment_equals_a_plain_version(spark, paths, links_in_block):
    rng = random.Random(3)
    words = "the unbelievable tokenisation 12345 über 日本語 ▁ don't  \n\n\t é😀 <|endoftext|> <s> </s> naïvely,".split(" ")
    texts = [None, "", " ", "   \n ", "a" * 500, " " * 300 + "x", "<|endoftext|>", "▁", "\x00"]
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(60)]
    texts += texts[-5:]
    rows = [(i, t, "extra", 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokens(docs, *paths, links_in_block=links_in_block).collect()}
    assert [got[i] for i in range(len(texts))] == plain_alignment(texts, paths)


def test_pairs_of_large_groups_are_made_in_slices():
    group_a, a = np.repeat([0, 1, 2], [5, 1, 3]), np.array([1, 1, 2, 3, 4, 1, 0, 1, 1])
    group_b, b = np.repeat([0, 1, 2], [4, 2, 1]), np.array([0, 0, 5, 6, 0, 1, 0])
    doc = np.array([0, 0, 1])
    want = Counter((doc[g] * 10 + x) * 10 + y for g, x in zip(group_a, a) for h, y in zip(group_b, b) if g == h)
    for at_once in (1, 3, 1000):
        key, number = alignment.linked_pairs(group_a, a, group_b, b, doc, (10, 10), at_once)
        assert dict(zip(key.tolist(), number.tolist())) == want


def test_null_ids_and_a_very_long_text(spark, paths):
    text = "longer and longer texts, " * 40_000
    docs = spark.createDataFrame([(None, text), (2**53 + 1, text), (None, "short")], "doc_id long, text string")
    rows = alignment.align_tokens(docs, *paths).collect()
    assert sorted(str(r.doc_id) for r in rows) == ["9007199254740993", "None", "None"]
    long = [r for r in rows if r.n_a > 10]
    assert len(long) == 2 and long[0][1:] == long[1][1:]
    assert len(long[0].groups.split(";")) == long[0].n_groups


def test_blocks_are_saved_a_few_to_a_file(spark, paths, tmp_path, monkeypatch):
    monkeypatch.setattr(alignment, "run_dir", lambda spark, name: f"{tmp_path}/{name}")
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(40)], "doc_id long, text string").coalesce(1)
    monkeypatch.setattr(alignment, "BYTES_AT_ONCE", 1)
    assert alignment.align_tokens(docs, *paths, links_in_block=1).count() == 40
    rows = [pq.ParquetFile(f).metadata.num_rows for f in tmp_path.glob("aligned/*.parquet")]
    assert sum(rows) > 8 and max(rows) <= alignment.BLOCKS_IN_FILE


def test_empty_table(spark, paths):
    assert alignment.align_tokens(spark.createDataFrame([], SCHEMA), *paths).count() == 0
