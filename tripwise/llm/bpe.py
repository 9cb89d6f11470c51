"""Byte-pair encoding by an automaton compiled from the merge list."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripwise.llm.storage import table

WORD_FILE = "word_bpe_49k.json"
_CACHED_WORDS = 150_000
_ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\x09-\x0D\x20a-z0-9]+")
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return {b: chr(b if b in plain else next(rest)) for b in range(256)}


@lru_cache(maxsize=1)
def _unassigned() -> re.Pattern:
    """Characters unknown to Python's Unicode tables, on which other tables may differ."""
    known = [unicodedata.category(chr(c)) != "Cn" for c in range(0x110000)]
    edges = [c for c in range(1, 0x110000) if known[c] != known[c - 1]] + [0x110000]
    return re.compile("[" + "".join(f"{chr(a)}-{chr(b - 1)}" for a, b in zip(edges[::2], edges[1::2])) + "]")


class MergeAutomaton:
    """A deterministic automaton that accepts exactly the token sequences which the merges yield.

    It has one state per token just read, and an arc for each token that may
    follow. At first, every single character may follow every other. Each merge
    of ``u`` and ``v`` then adds a gadget for the new token ``w``:

    * the state after ``w`` starts with the arcs that the state after ``v`` has;
    * the arc ``v`` leaves the state after ``u``;
    * every state that still has an arc ``u`` gains an arc ``w``.

    Arcs are kept as the gadgets that made them, since most of the billions of
    token pairs never occur; a pair is resolved on first use and then read from
    the transition table.
    """

    def __init__(self, vocab: dict[str, int], merges: list, suffix: str = ""):
        self.vocab, self.suffix = vocab, suffix
        self.parts: dict[int, tuple[int, int, int]] = {}
        self.cut: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            u, v = vocab[left], vocab[right]
            self.parts[vocab[left + right]] = (rank, u, v)
            self.cut[u, v] = rank
        self.longest = max(map(len, vocab))
        self.arcs: dict[tuple[int, int], bool] = {}

    def _has_arc(self, s: int, t: int, time: int) -> bool:
        """Whether ``t`` may follow ``s`` once the merges before ``time`` are built in."""
        while True:
            if self.cut.get((s, t), time) < time:
                return False
            made_s, made_t = self.parts.get(s, (-1,))[0], self.parts.get(t, (-1,))[0]
            if made_s < 0 and made_t < 0:
                return True
            if made_t > made_s:
                time, t = made_t + 1, self.parts[t][1]
            elif made_s > made_t:
                time, s = made_s, self.parts[s][2]
            else:
                time, s, t = made_s, self.parts[s][2], self.parts[t][1]

    def follows(self, s: int, t: int) -> bool:
        """The transition table: whether the automaton has an arc ``t`` after ``s``."""
        fits = self.arcs.get((s, t))
        if fits is None:
            fits = self.arcs[s, t] = self._has_arc(s, t, 1 << 60)
        return fits

    def encode(self, word: str) -> list[int]:
        """The token ids of one word, given as byte letters.

        Only one path of arcs spells the word. From each position the longest
        token is tried first. A position reached by an arc is always reached in
        the same state, so one that led nowhere is never tried again.
        """
        get, length = self.vocab.get, len(word)
        path: list[int] = []
        starts: list[int] = []
        dead = set()
        at, end = 0, min(length, self.longest)
        while at < length:
            while end > at:
                token = get(word[at:end] if end < length else word[at:] + self.suffix)
                if token is not None and end not in dead and (not path or self.follows(path[-1], token)):
                    break
                end -= 1
            if end > at:
                path.append(token)
                starts.append(at)
                at, end = end, min(length, end + self.longest)
            else:
                dead.add(at)
                path.pop()
                at, end = starts.pop(), at - 1
        return path


class _Words(dict):
    """Packed token ids of each distinct word, encoded when first met."""

    def __init__(self, automaton: MergeAutomaton):
        super().__init__()
        self.automaton, self.letters = automaton, byte_letters()

    def __missing__(self, word: str) -> bytes:
        ids = self.automaton.encode(word.encode("utf-8", "replace").decode("latin-1").translate(self.letters))
        self[word] = packed = b"".join(i.to_bytes(4, "little") for i in ids)
        return packed


class WordTokenizer:
    """Encodes and decodes texts by a tokenizer file with word-end BPE."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        model = parsed["model"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.automaton = MergeAutomaton(model["vocab"], model["merges"], model["end_of_word_suffix"])
        self.words = _Words(self.automaton)
        self.library = Tokenizer.from_str(spec)
        self.labels = {i: t for t, i in [*model["vocab"].items(), *self.special.items()]}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if len(self.words) > _CACHED_WORDS:
            self.words.clear()
            self.automaton.arcs.clear()
        out = []
        for k, part in enumerate(self.cut.split(text)):
            if k % 2:
                out.append(self.special[part].to_bytes(4, "little"))
            elif part.isascii():
                out += map(self.words.__getitem__, _ASCII_WORDS.findall(part.lower()))
            elif not " ".join(part.split()).isprintable() and _unassigned().search(part):
                # Only the library knows how it splits these characters.
                plain = self.library.normalizer.normalize_str(part)
                for word, _ in self.library.pre_tokenizer.pre_tokenize_str(plain):
                    out += [i.to_bytes(4, "little") for i in self.automaton.encode(word)]
            else:
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                out += map(self.words.__getitem__, _WORDS.findall(plain))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The labels of the ids' arcs, separated by spaces."""
        return " ".join(map(self.labels.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=1)
def _tokenizer(spec: str) -> WordTokenizer:
    return WordTokenizer(spec)


def tokenized(docs: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode the result.

    Returns ``id_col``, ``n_tokens``, ``token_ids`` (binary: little-endian
    unsigned 32-bit integers) and ``decoded``. ``tokenizer_file`` defaults to
    the word-end BPE file in the folder that TOKENIZER_DIR names; the driver
    reads it and sends its fixed-size content to the executors. Special tokens
    written in a text become their ids. A null text counts as empty and has no
    tokens; repeated rows, null ids and other columns change nothing.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE)
    with open(path, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        tokenizer = _tokenizer(spec.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                ids = [tokenizer.encode(t or "") for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                    pa.array([tokenizer.decode(x) for x in ids], pa.string()),
                ], [id_col, "n_tokens", "token_ids", "decoded"])

    source = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("__text"))
    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(run, f"`{id_col}` {kind}, n_tokens long, token_ids binary, decoded string")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded texts."""
    return tokenized(table(spark, root, "documents")).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
