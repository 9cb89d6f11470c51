"""The vocabulary audit against a plain count of every term."""

import collections
import re

from tripwise.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def by_plain_count(rows, min_docs, top):
    used, spread = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for text, lang, source in rows:
        terms = TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        used[lang or "", source or ""].update(terms)
        spread[lang or ""].update(set(terms))
    found = set()
    for lang in {g[0] for g in used}:
        kept = [t for t, n in spread[lang].items() if n >= min_docs]
        sources = [s for at, s in used if at == lang]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole = shares(sum((used[lang, s] for s in sources), collections.Counter()))
        each = {s: shares(used[lang, s]) for s in sources}
        for source, own in each.items():
            pairs = [(-sum(abs(own[t] - each[o][t]) for t in kept), o.encode()) for o in sources if o != source]
            terms = [(whole[t] - own[t], t.encode()) for t in kept if used[lang, source][t] and own[t] > whole[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, source, part, item.decode(), -value, k) for k, (value, item) in enumerate(ranked, 1)}
    return found


def found(df, **options):
    rows = [tuple(r) for r in divergence.divergence(df, **options).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_odd_texts_ties_and_groups_without_terms(spark):
    rows = [(f"Common WORD é{k % 3} ß😀 x{'yz'[k % 2]}", "en", f"s{k % 4}") for k in range(40)]
    rows += [(None, "en", "s9"), ("", "de", None), ("12 34", "de", "a"), ("long " * 3000, None, "s0"), (rows[0])]
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows], "text string, lang string, source string, term string, n int")
    for top in (1, 3, 50):
        assert found(df, min_docs=3, top=top) == by_plain_count(rows, 3, top)
    assert found(df.limit(0)) == set()


def test_terms_cut_into_blocks_and_pieces(spark, monkeypatch):
    rows = [(" ".join(f"w{chr(97 + (k * j) % 26)}{chr(97 + j % 26)}" for j in range(60)), "en", f"s{k % 5}") for k in range(50)]
    monkeypatch.setattr(divergence, "_BLOCK_CELLS", 100)
    df = spark.createDataFrame(rows, "text string, lang string, source string")
    assert found(df, min_docs=2) == by_plain_count(rows, 2, 50)
    monkeypatch.setattr(divergence, "_PIECE_BYTES", 7)
    assert [t for part in divergence._terms(b"One two-three four55five") for t in part] == [b"one", b"two", b"three", b"four", b"five"]


def test_real_documents(spark, data_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text", "lang", "source").collect()]
    assert {tuple(r) for r in divergence.source_vocabularies(spark, f"{data_dir}/sf0.001").collect()} == by_plain_count(rows, 30, 50)
