"""Token counts of whole texts under a byte-level BPE vocabulary.

Most words of a text are one token each.  Which vocabulary strings encode alone as exactly
one token is proved once, when a worker starts; a text's pre-tokens are then looked up
directly, and only the ones that are not in the table go through the merges.  The result of
a merge is remembered up to a bound, after which the table starts again from the proved
strings.

Splitting a text into pre-tokens and looking them up are numpy operations over about a
million characters at a time, so memory does not grow with the length of a text.

A NULL text counts as empty: no bytes, no tokens.  Rows are counted one by one, so repeated
ids and repeated rows come back as they are.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.sources import read_table

VOCABULARY = "byte_bpe_50k.json"
LIMIT = 1024

LETTER, NUMBER, OTHER, SPACE, END = 1, 2, 3, 4, 5
# A text may be cut between a visible character and a single space that starts a word.
CUT = re.compile(r"\S(?= \S)")
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FACTOR = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
SLOT_BITS = 21
CHARS_AT_ONCE = 1 << 19


def vocabulary_path(name: str = VOCABULARY) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _slices(text: str, size: int) -> Iterator[str]:
    at = 0
    while len(text) - at > size and (cut := CUT.search(text, at + size)):
        yield text[at : cut.end()]
        at = cut.end()
    yield text[at:]


class PieceTable:
    """Encodes texts to token ids through a table of known pre-tokens.

    ``path`` is a ``tokenizers`` file with a byte-level BPE model.  Texts that hold one of
    its special strings are encoded by the library itself, which gives them their ids.
    """

    def __init__(self, path: str, max_pieces: int = 1_000_000):
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec["pre_tokenizer"] or {}
        if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        self.special = [t["content"] for t in spec["added_tokens"]]
        vocab = {k: v for k, v in spec["model"]["vocab"].items() if k not in self.special}
        as_bytes = {c: b for b, c in _byte_letters().items()}
        strings = {bytes(as_bytes[c] for c in token): i for token, i in vocab.items()}
        self.merges = tiktoken.Encoding("pieces", pat_str=WORDS, mergeable_ranks=strings, special_tokens={})
        self.kind = np.zeros(0x110000, np.uint8)
        self._grow(4 * CHARS_AT_ONCE)
        self.max_pieces = max_pieces
        self._prove(strings)

    def _grow(self, size: int) -> None:
        self.power = np.cumprod(np.full(size, np.uint64(FACTOR)))
        self.inverse = np.cumprod(np.full(size, np.uint64(pow(FACTOR, -1, 1 << 64))))

    def _prove(self, strings: dict[bytes, int]) -> None:
        """Seed the table with the vocabulary strings that encode alone as one token."""
        self._clear()
        whole = []
        for token in strings:
            text = token.decode("utf-8", "ignore")
            if text and text.encode() == token and self.merges.encode_ordinary(text) == [strings[token]]:
                whole.append(text)
        self.proved = whole
        self._learn_whole()

    def _clear(self) -> None:
        self.keys = np.zeros(1 << SLOT_BITS, np.uint64)
        self.slots = np.zeros(1 << SLOT_BITS, np.int32)
        self.count = np.zeros(0, np.int32)
        self.start = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn_whole(self) -> None:
        for at in range(0, len(self.proved), 10_000):
            part = self.proved[at : at + 10_000]
            joined, code, lengths = self._codes(part)
            first = np.cumsum(lengths + 1) - lengths - 1
            hashes = self._hash(code, first, first + lengths)
            self._add(hashes, part)

    def _add(self, hashes: np.ndarray, pieces: list[str]) -> np.ndarray:
        """Encode new pieces and return their places in the table."""
        ids = list(map(self.merges.encode_ordinary, pieces))
        count = np.fromiter(map(len, ids), np.int32, len(ids))
        place = np.arange(len(self.count), len(self.count) + len(ids), dtype=np.int32)
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(count) - count])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.uint32, int(count.sum()))])
        self.count = np.concatenate([self.count, count])
        slot = hashes >> np.uint64(64 - SLOT_BITS)
        self.keys[slot] = hashes
        self.slots[slot] = place
        return place

    @staticmethod
    def _codes(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
        """The texts with a closing character each, as one string and as code points."""
        joined = "\0".join(texts) + "\0"
        code = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        return joined, code, np.fromiter(map(len, texts), np.int64, len(texts))

    def _hash(self, code: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        if len(code) > len(self.power):
            self._grow(len(code))
        total = np.zeros(len(code) + 1, np.uint64)
        np.cumsum((code + np.uint64(1)) * self.power[: len(code)], out=total[1:])
        found = (total[end] - total[start]) * self.inverse[start]
        found ^= found >> np.uint64(29)
        return found * np.uint64(0xBF58476D1CE4E5B9) | np.uint64(1)

    def _kinds(self, code: np.ndarray) -> np.ndarray:
        """Character classes as the library's own splitter has them, asked once for each character."""
        kind = self.kind[code]
        if not kind.all():
            pieces = self.library.pre_tokenizer.pre_tokenize_str
            for c in np.unique(code[kind == 0]):
                joins = [len(pieces(before + chr(c))) == 1 for before in "a1!"]
                self.kind[c] = LETTER if joins[0] else NUMBER if joins[1] else OTHER if joins[2] else SPACE
            kind = self.kind[code]
        return kind

    def _starts(self, code: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """True where a pre-token or a closing character begins."""
        kind = self._kinds(code)
        kind[np.cumsum(lengths + 1) - 1] = END
        begins = np.ones(len(code), bool)
        np.not_equal(kind[1:], kind[:-1], out=begins[1:])
        run = np.flatnonzero(begins)
        after = np.append(run[1:], len(code))
        what = kind[run]
        follows = np.append(what[1:], END)
        # The last white space before a word is a pre-token of its own, or part of the word if it is a space.
        last = after[(what == SPACE) & (follows != END)] - 1
        begins[last] = True
        begins[last[code[last] == 32] + 1] = False
        # 's, 't, 're and the like, where the apostrophe stands alone and no space belongs to it.
        mark = run[(what == OTHER) & (after - run == 1) & (follows == LETTER)]
        mark = mark[(code[mark] == 39) & begins[mark]]
        one = code[mark + 1]
        two = code[np.minimum(mark + 2, len(code) - 1)]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        begins[mark[short | long] + 1] = False
        begins[mark[short] + 2] = True
        begins[mark[long & ~short] + 3] = True
        begins[np.cumsum(lengths + 1) - 1] = True
        return begins

    def _places(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The table places of all pre-tokens, and how many each text has."""
        joined, code, lengths = self._codes(texts)
        start = np.flatnonzero(self._starts(code, lengths))
        end = np.append(start[1:], len(code))
        closing = np.cumsum(lengths + 1) - 1
        inside = np.ones(len(start), bool)
        inside[np.searchsorted(start, closing)] = False
        start, end = start[inside], end[inside]
        per_text = np.diff(np.searchsorted(start, closing), prepend=0)
        hashes = self._hash(code, start, end)
        slot = hashes >> np.uint64(64 - SLOT_BITS)
        place = self.slots[slot]
        missing = np.flatnonzero(self.keys[slot] != hashes)
        if len(missing):
            new, first, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            at = missing[first]
            place[missing] = self._add(new, [joined[s:e] for s, e in zip(start[at].tolist(), end[at].tolist())])[back]
        return place, per_text

    def _groups(self, texts: Iterable[str]) -> Iterator[tuple[list[int], list[str]]]:
        """Slices of texts, about CHARS_AT_ONCE characters together, with the texts' numbers."""
        whose, parts, size = [], [], 0
        for i, text in enumerate(texts):
            for part in _slices(text, CHARS_AT_ONCE):
                whose.append(i)
                parts.append(part)
                size += len(part)
                if size >= CHARS_AT_ONCE:
                    yield whose, parts
                    whose, parts, size = [], [], 0
        if parts:
            yield whose, parts

    def _renew(self) -> None:
        if len(self.count) > self.max_pieces:
            self._clear()
            self._learn_whole()

    def _plain(self, text: str) -> bool:
        return not any(s in text for s in self.special)

    def counts(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text."""
        total = np.zeros(len(texts), np.int64)
        plain = [t if self._plain(t) else "" for t in texts]
        for whose, parts in self._groups(plain):
            place, per_text = self._places(parts)
            upto = np.concatenate([[0], np.cumsum(self.count[place], dtype=np.int64)])
            edge = np.concatenate([[0], np.cumsum(per_text)])
            np.add.at(total, whose, np.diff(upto[edge]))
            self._renew()
        for i, text in enumerate(texts):
            if text and not self._plain(text):
                total[i] = len(self.library.encode(text, add_special_tokens=False).ids)
        return total

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Token ids of each text, in order."""
        plain = [t if self._plain(t) else "" for t in texts]
        now, held = 0, []

        def whole(i: int) -> np.ndarray:
            if texts[i] and not self._plain(texts[i]):
                return np.array(self.library.encode(texts[i], add_special_tokens=False).ids, np.uint32)
            return held[0] if len(held) == 1 else np.concatenate(held)

        for whose, parts in self._groups(plain):
            place, per_text = self._places(parts)
            count = self.count[place].astype(np.int64)
            upto = np.concatenate([[0], np.cumsum(count)])
            ids = self.ids[np.repeat(self.start[place] - upto[:-1], count) + np.arange(upto[-1])]
            edge = upto[np.concatenate([[0], np.cumsum(per_text)])]
            for k, i in enumerate(whose):
                if i != now:
                    yield whole(now)
                    now, held = i, []
                held.append(ids[edge[k] : edge[k + 1]])
            self._renew()
        if texts:
            yield whole(now)


@lru_cache(maxsize=1)
def piece_table(path: str) -> PieceTable:
    """The table of this worker process, kept from task to task."""
    return PieceTable(path)


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary file:
    visible Latin-1 characters stand for themselves, the others for code points from 256 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(hidden)}


def text_parts(batch: pa.RecordBatch, column: str = "text", size: int = 4_000_000) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """A batch in slices whose texts have about ``size`` bytes together, a NULL text as ''."""
    texts = batch.column(column)
    upto = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(batch):
        before = upto[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(upto, before + size)))
        part = batch.slice(at, end - at)
        yield part, [t or "" for t in part.column(column).to_pylist()]
        at = end


def count_tokens(docs: DataFrame, path: str, limit: int = LIMIT, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(path)
        for batch in batches:
            for part, texts in text_parts(batch):
                yield pa.record_batch({"doc_id": part.column("doc_id"), "n_bytes": part.column("n_bytes"), "n_tokens": pa.array(table.counts(texts))})

    rows = docs.select(
        F.col(id_column).alias("doc_id"),
        F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text_column).alias("text"),
    )
    kind = rows.schema["doc_id"].dataType.simpleString()
    out = rows.mapInArrow(counted, f"doc_id {kind}, n_bytes long, n_tokens long")
    return out.withColumn("over_limit", F.col("n_tokens") > limit)


def run_count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document."""
    return count_tokens(read_table(spark, root, "documents"), vocabulary_path())
