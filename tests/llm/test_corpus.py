"""Each corpus operator against a brute-force version or a known answer, odd rows included."""

import collections
import os
import random
import re
import tempfile

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tripwise.llm import addresses, bpe, components, contamination, extraction, language, minhash, personal, quality, repeats, vectors

WORDS = "river stone light harbor winter garden silver paper window engine forest candle market bridge copper".split()


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "s", "ed", "ing"]) for _ in range(n))


def frame(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def groups(edges, nodes):
    top = {n: n for n in nodes}

    def find(n):
        while top[n] != n:
            n = top[n]
        return n
    for a, b in edges:
        a, b = find(a), find(b)
        top[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up texts: copies, near copies, odd and missing ones; with extra columns of clashing names."""
    base = prose(1, 300).split()
    rows = [(k, prose(k, 60)) for k in range(20)] + [(100, " ".join(base)), (101, " ".join(base)), (102, " ".join(base[:290] + ["new"] * 4))]
    rows += [(200, None), (201, ""), (202, " \n\t"), (203, "One"), (204, "one"), (205, "x" * 100_000), (206, "é 😀 ẞ"), (207, "A.")]
    return spark.createDataFrame([(i, t, "en", "src1", len(t or ""), 0, "x") for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, id int, component string")


def test_components_of_chains_and_hubs(spark):
    edges = [(k, k + 1) for k in range(0, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (300, 200)]
    found = {r.node: r.component for r in components.connected_components(frame(spark, edges, "src long, dst long")).collect()}
    assert found == {n: c for n, c in groups(edges, {n for e in edges for n in e}).items()}


def test_near_duplicates_equal_brute_force(spark, odd_docs):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        return {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    sets = {r.doc_id: shingles(r.text) for r in odd_docs.collect()}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 85 * max(len(sets[a] | sets[b]), 1)]
    want = groups(links, sets)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicates(odd_docs, percent=85).collect()}
    assert got == {d: (len(s), want[d], want[d] == d) for d, s in sets.items()}
    assert want[204] == 203 and want[102] == 100


def test_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(60, 16))
    rows = [v.tolist() for v in base] + [(v + draw.normal(size=16) * 0.1).tolist() for v in base[:20]] + [base[0].tolist()] * 3
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16]
    x = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    np.fill_diagonal(near, False)
    want = groups(np.argwhere(near).tolist(), range(len(rows) + len(odd)))
    got = vectors.near_vectors(frame(spark, list(enumerate(rows + odd)), "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {
        k: (int(near[k].sum()) if k < len(rows) else 0, want[k]) for k in range(len(rows) + len(odd))}


def test_vectors_of_every_length_are_compared(spark):
    draw = np.random.default_rng(5)
    rows = [v.tolist() for n in (16, 16, 8, 1) for v in draw.normal(size=(4, n)) for v in (v, v * 2 + 0.01)]
    alike = lambda a, b: len(a) == len(b) and np.dot(a, b) >= 0.9 * np.linalg.norm(a) * np.linalg.norm(b)
    want = [sum(alike(a, b) for b in rows) - 1 for a in rows]
    got = vectors.near_vectors(frame(spark, list(enumerate(rows)), "vec_id long, embedding array<double>")).collect()
    assert [r.n_links for r in sorted(got)] == want and min(want[16:24]) > 0


def test_extraction_of_unseen_markup(spark):
    line = "Then the city was quiet and nobody came back to the square."
    model = extraction.fit_content_model(extraction.dressed_pages([f"<h1>{prose(k, 4)}</h1>" + "".join(
        f"<p>{prose(k * 50 + j, 12)}.</p>" for j in range(5)) for k in range(300)]))
    pages = [(1, "u", f'<html><nav><a href=/>Home</a></nav><article><h1>Tea &amp;  milk</h1><p>{line}<p>Ok.<script>var p="<p>no";</script>'
                      f'<div class="comments"><p>{line}</p></div></article><footer>{line}</footer>'), (2, None, None), (3, "", ""), (4, "u", "<!-- <p")]
    got = {r.page_id: r.text for r in extraction.main_texts(frame(spark, pages, "page_id long, url string, html string"), model).collect()}
    assert got == {1: f"Tea & milk\n\n{line}\n\nOk.", 2: "", 3: "", 4: ""}


@pytest.mark.parametrize("page", [
    "<html><head><title>Tea</title><style>p {}</style><body><p>One.</p><p>Two.</p>",
    "<title>Tea</title><p>One.<svg viewBox='0 0 1 1'/><p>Two.",
    "<head><title>Tea</title></head><p>One.</p><svg/><p>Two.</p><svg><text>no</text></svg>",
    "<p>One.</p><button><p>Two.</p><button>no</button><script src='a.js'/>",
    "<p data-main=yes>One.</p><svg><svg>no</svg>no</svg><p data-main='5'>Two.<script src=/a/>no</script><textarea>no <p>no",
])
def test_hidden_elements_without_end_tags_keep_the_page(page):
    assert [t for t in extraction.page_tree(page).text if t] == ["One.", "Two."]


def test_training_ignores_labels_that_sites_set():
    assert extraction.fit_content_model(extraction.dressed_pages(["<p data-main=yes>One.</p><div data-main='5'>Two.</div>"]), rounds=1).names


def test_blocks_reach_aliases_but_not_allowed_addresses(spark):
    pages = frame(spark, [(1, "http://A.net/es/x", '<link rel="canonical" href="http://b.org/k">'), (2, "http://b.org/k?z=1", ""),
                          (3, "http://www.example.com/en/q", '<meta http-equiv=refresh content="0; url=http://b.org/k">'),
                          (4, None, None), (5, "nourl", "x"), (6, "http://c.org/", None)], "page_id long, url string, html string")
    got = addresses.judged_addresses(pages, addresses.stated_aliases(pages), addresses.SITE_RULES).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {
        1: ("a.net", "/es/x", "net/es/", "block"), 2: ("b.org", "/k", None, "block"),
        3: ("www.example.com", "/en/q", "www.example.com/en/", "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("c.org", "/", None, "allow")}


def test_aliases_are_those_that_the_markup_states():
    page = """<link rel=stylesheet href="/refresh.css"><meta name="canonical" content="0; url=/no"><!-- <link rel=canonical href=/no> -->
        <meta content="0; URL='next.html?a=1&amp;b=2'" http-equiv="Refresh"><link href="../x" rel="nofollow Canonical"><meta http-equiv=refresh content=5>"""
    assert addresses.targets_of("http://a.org/b/c/d?e", page) == ["http://a.org/b/c/next.html?a=1&b=2", "http://a.org/b/x"]
    assert addresses.targets_of("http://a.org/b", '<base href="//c.org/d/"><link rel=canonical href=e>') == ["http://c.org/d/e"]


def test_blocks_keep_to_the_query(spark):
    link = '<link rel=canonical href="{}">'.format
    pages = frame(spark, [(1, "http://a.net/es/x", link("http://b.org/i?id=1")), (2, "http://b.org/i?id=1", ""), (3, "http://b.org/i?id=2", ""),
                          (4, "http://b.org/i", ""), (5, "http://a.net/es/y", link("http://b.org/k")), (6, "http://b.org/k?z", link("/m")),
                          (7, "http://b.org/m", "")], "page_id long, url string, html string")
    got = addresses.judged_addresses(pages, addresses.stated_aliases(pages), addresses.SITE_RULES).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == {1, 2, 5, 6, 7}


def test_quality_on_unseen_documents(spark, data_dir):
    scored = quality.scored_documents(spark, f"{data_dir}/sf0.01")
    rows = scored.where("held_out").join(spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet"), "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_quality_without_labels_or_text(spark, odd_docs):
    model = quality.fit_quality(odd_docs, frame(spark, [(1, None)], "doc_id long, quality int"))
    assert {r.score for r in quality.quality_scores(odd_docs, model).collect()} == {0.5}


@pytest.mark.parametrize("crowd", [300, 3, 1])
def test_repeats_equal_brute_force(spark, odd_docs, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "BLOCK_PIECES", crowd)
    length, texts = 400, {r.doc_id: (r.text or "").encode() for r in odd_docs.collect()}
    seen = collections.Counter(t[k:k + length] for t in texts.values() for k in range(len(t) - length + 1))
    got = {r.doc_id: bytes(r.kept) for r in repeats.without_repeats(odd_docs).collect()}
    for doc, text in texts.items():
        gone = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if seen[text[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        assert got[doc] == bytes(c for c, g in zip(text, gone) if not g)


def test_repeats_around_a_crowded_passage(spark, monkeypatch):
    """Many texts share a passage; some also share what stands beside it, on one side or both."""
    monkeypatch.setattr(repeats, "BLOCK_PIECES", 4)
    shared = prose(50, 30)[:200]
    texts = [prose(60 + k % 9, 60) + shared + prose(90 + k % 7, 60) for k in range(40)] + [prose(60, 60)[-150:] + shared + "x" * 40]
    data = [t.encode() for t in texts]
    seen = collections.Counter(t[k:k + 400] for t in data for k in range(len(t) - 399))
    got = {r.doc_id: r.kept for r in repeats.without_repeats(frame(spark, list(enumerate(texts)))).collect()}
    for doc, text in enumerate(data):
        gone = {k + j for k in range(len(text) - 399) if seen[text[k:k + 400]] > 1 for j in range(400)}
        assert bytes(got[doc]) == bytes(c for j, c in enumerate(text) if j not in gone)


def test_tokens_equal_the_tokenizers_library(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_FILE)
    library = Tokenizer.from_file(path)
    texts = [r.text or "" for r in odd_docs.collect()] + ["It's ALL <|endoftext|> 12 ΑΣ ½ they'll", "ababab" * 30, "=" * 99]
    got = {r.doc_id: r for r in bpe.tokenized(frame(spark, list(enumerate(texts))), path).collect()}
    for k, text in enumerate(texts):
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(got[k].token_ids, "<u4").tolist() == ids and got[k].n_tokens == len(ids)
        assert got[k].decoded == library.decode(ids, skip_special_tokens=False)


def test_edited_benchmark_items_are_found(spark, odd_docs):
    item = [f"word{k}" for k in range(40)]
    edited = [w if k % 6 else "other" for k, w in enumerate(item)]
    docs = frame(spark, [(1, prose(5, 50) + " " + " ".join(edited) + " " + prose(6, 50)), (2, prose(7, 90)), (3, None), (4, ""),
                         (5, " ".join(item).upper())])
    bench = frame(spark, [(9, " ".join(item)), (10, None), (11, ""), (12, "!!")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in contamination.contaminated(docs, bench).collect()}
    assert set(found) == {(1, 9), (5, 9)} and found[5, 9] == 1 and 0.6 <= found[1, 9] < 0.8
    assert contamination.contaminated(docs, bench.limit(0)).count() == 0


def test_copied_and_edited_benchmark_items_equal_brute_force(spark):
    """Made-up items of all lengths, edited; one edited copy stands in 50 documents."""
    draw = random.Random(8)
    items = [[draw.choice(WORDS) + str(draw.randint(0, 9)) for _ in range(n)] for n in [*range(1, 16), 25, 40]]
    texts = [prose(k, 20).split() + [w if j % 5 != 4 else "other" for j, w in enumerate(items[-1])] + prose(k + 99, 20).split() for k in range(50)]
    for item in items * 12:
        text = []
        for word in item:
            edit = draw.random()
            text += [word] if edit > 0.25 else ["new"] if edit > 0.15 else ["new", word] if edit > 0.05 else []
        texts.append(["start", *text, "end"])
    codes = {w: k for k, w in enumerate(sorted({w for t in texts + items for w in t}))}
    coded = lambda words: np.array([codes[w] for w in words])
    scores = {(d, i): contamination.alignment_score(coded(item), coded(text)) / len(item)
              for d, text in enumerate(texts) for i, item in enumerate(items)}
    found = contamination.contaminated(frame(spark, [(k, " ".join(t)) for k, t in enumerate(texts)]),
                                       frame(spark, [(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): r.score for r in found} == {pair: s for pair, s in scores.items() if s >= 0.6}
    assert all((k, len(items) - 1) in {(r.doc_id, r.item_id) for r in found} for k in range(50))


def test_exact_personal_data_equals_plain_patterns():
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    draw = random.Random(4)  # the texts are random characters made up for this test
    for _ in range(5000):
        text = "".join(draw.choice("0123456789..  +-()@ab%é") for _ in range(draw.randint(0, 70)))
        want = sorted((m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if k == 0 or personal._valid(k, m[0]))
        assert [tuple(s) for s in personal.exact_spans(text)] == want


def test_redaction_keeps_other_columns(spark):
    # The address and numbers are made up for this test.
    docs = frame(spark, [(1, "write to a.b@mail.example.com or +1 (017) 555-7713 now", 7), (2, None, 8), (3, "", 9)], "doc_id long, text string, spans int")
    detector = personal.fit_detector(docs)
    assert [tuple(r) for r in personal.redacted(docs, detector).orderBy("doc_id").collect()] == [
        (1, "write to [EMAIL] or [PHONE] now", 7), (2, None, 8), (3, "", 9)]
    assert [len(r.spans) for r in personal.personal_spans(docs, detector).orderBy("doc_id").collect()] == [2, 0, 0]


def test_languages_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = language.fit_text_model(docs.where("doc_id % 2 = 0"))
    rows = language.identified(language.document_evidence(docs.where("doc_id % 2 = 1")).withColumn("declared", language.F.lit(None).cast("string")),
                               model, ["doc_id"]).join(docs, "doc_id").collect()
    assert np.mean([r.language == r.lang for r in rows]) > 0.97 and all(r.accepted for r in rows)


def test_rare_languages_are_learned(spark):
    """Made-up words stand for a language with few and short texts."""
    few = [(k, " ".join(random.Random(k).choices("zyx qwu vubo wuqy xoz".split(), k=12)), "Xx-a", None) for k in range(12)]
    docs = frame(spark, few + [(k, prose(k, 3000), "en", None) for k in range(100, 200)], "doc_id long, text string, lang string, source string")
    model = language.fit_text_model(docs)
    assert model.languages == ["en", "xx"]
    got = language.identified(language.document_evidence(docs), model, ["doc_id"]).collect()
    assert all((r.language == "xx") == (r.doc_id < 100) for r in got)


def test_stages_judge_each_row_by_itself(spark):
    """Made-up rows: repeated with their id, two texts under one id, and without an id."""
    item = prose(70, 40)
    rows = [(1, prose(1, 60)), (1, prose(1, 60)), (2, prose(2, 60)), (2, ""), (2, item), (None, ""), (None, item), (None, prose(3, 60)), (0, prose(3, 60))]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    frame(spark, [(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, root)
    assert sorted((r.doc_id, r.text) for r in docs.collect()) == [(0, prose(3, 60)), (1, prose(1, 60)), (2, prose(2, 60))]


def test_stages_survive_odd_and_empty_tables(spark, odd_docs, data_dir):
    for docs in (odd_docs, odd_docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, docs, f"{data_dir}/sf0.001")
            assert out.columns == docs.columns or set(out.columns) == set(docs.columns), name
            out.collect()
        assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() == docs.count()
    kept = {r.doc_id for r in corpus_pipeline.in_known_language(spark, odd_docs, "").collect()}
    assert {207, 203, 0}.issubset(kept) and not kept & {200, 201, 202}


def test_main_text_without_article_elements(spark):
    """Made-up pages with unnamed containers; none has an article element to learn from."""
    page = lambda body: f"<html><head><title>t</title></head><body>{body}</body></html>"
    menu, foot = '<nav class="menu"><ul><li><a href="/">Home</a></li><li><a href="/b">News</a></li></ul></nav>', '<footer class="footer"><p>All rights</p></footer>'
    text = "<p>First the rain came over the hills.</p><p>Then everybody went inside.</p>"
    rows = [(1, "", page(f"<section><h2>Rain</h2>{text}</section>")), (2, "", page(f"{menu}<div>{text}</div>{foot}")), (3, "", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extraction.main_texts(pages, extraction.learned_from(pages)).collect()}
    whole = "First the rain came over the hills.\n\nThen everybody went inside."
    assert found == {1: f"Rain\n\n{whole}", 2: whole, 3: ""}


def test_tokens_of_characters_newer_than_the_tables():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_FILE), encoding="utf-8") as file:
        spec = file.read()
    library, own = Tokenizer.from_str(spec), bpe.WordTokenizer(spec)
    for code in [0x558, 0x58B, 0x208F, 0xA7CB, 0x10940, 0x1FAE9, 0x2FFFE]:
        text = f"Über a{chr(code)}b {chr(code)}1 !{chr(code)}"
        assert list(memoryview(own.encode(text)).cast("I")) == library.encode(text, add_special_tokens=False).ids
