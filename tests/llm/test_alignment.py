"""Aligned tokens against a plain walk over byte ranges, with the tokenizers' own libraries."""

import collections
import hashlib
import os
import re

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tripwise.llm import alignment
from tripwise.llm.bpe import byte_letters


@pytest.fixture(scope="module")
def encoders():
    folder = os.environ["TOKENIZER_DIR"]
    left = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_FILE))
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_FILE))
    letters = {c: b for b, c in byte_letters().items()}

    def piece(i):
        p = right.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()

    return (lambda text: [(i, bytes(letters[c] for c in left.id_to_token(i)))
                          for i in left.encode(" " + text, add_special_tokens=False).ids],
            lambda text: [(i, piece(i)) for i in right.encode(text)])


def ranges(tokens):
    at, out = 0, []
    for i, label in tokens:
        out.append((at, at + len(label), i))
        at += len(label)
    return out


def by_plain_walk(rows, encoders):
    links, plain, counts = {}, {}, collections.Counter()
    for doc, text in rows:
        sides = [encode(text) if text else [] for encode in encoders]
        whole = all(b"".join(label for _, label in s) == b" " + (text or "").encode() for s in sides)
        a, b = map(ranges, sides) if text and whole else ([], [])
        ends = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        groups = ["|".join(",".join(str(i) for s, e, i in side if low <= s and e <= high) for side in (a, b))
                  for low, high in zip([0, *ends], ends)]
        links[doc] = [(i, j) for s, e, i in a for t, f, j in b if t < e and s < f]
        counts.update(set(links[doc]))
        plain[doc] = len(a), len(b), len(groups), len(links[doc]), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
    best = collections.Counter()
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    return {(doc, *p[:4], sum(counts[x] == best[x[0]] for x in links[doc]), sum(counts[x] for x in links[doc]), p[4])
            for doc, p in plain.items()}


@pytest.mark.parametrize("local_links", [4_000_000, 0])
def test_equal_to_a_plain_walk(spark, data_dir, encoders, local_links):
    texts = [None, "", " ", "a  b\n\n c<|endoftext|><s>", "x" * 2000, "é😀 中文字 ﬁ\x00", "▁x", "<0x41> <unk>", "  lead and trail  ",
             "\xa0a　b\t\tc\r\n", "same words", "same words", "the same words again", " " * 60_000 + "z"]
    rows = list(enumerate(texts))
    rows += [(100 + r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect() if r.n_chars < 3000][:80]
    df = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id long, text string, row int, links string")
    found = [tuple(r) for r in alignment.aligned(df, local_links=local_links).collect()]
    assert len(found) == len(rows)
    assert set(found) == by_plain_walk(rows, encoders)


def test_empty_table(spark):
    assert alignment.aligned(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_forgotten_windows_are_aligned_again(spark, monkeypatch, encoders):
    monkeypatch.setattr(alignment, "_MEMO_TOKENS", 20)
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, alignment.BYTE_FILE), encoding="utf-8") as spec, open(os.path.join(folder, alignment.PIECE_FILE), "rb") as model:
        aligner = alignment.Aligner(alignment.ByteTokenizer(spec.read()), alignment.PieceTokenizer(model.read()))
    text = "One window after another, again and again: one window after another"
    first, again = aligner.align(text), aligner.align(text)
    assert first[:5] == again[:5]
    assert len(aligner.windows) < 10
