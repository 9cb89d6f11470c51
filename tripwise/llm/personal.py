"""Find and redact personal data: exact patterns, plus candidates chosen by boosted trees."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.boosting import Trees
from tripwise.llm.storage import hashed_sample, table

KINDS = ("email", "ip", "card", "phone")
MAX_TRAINING_DOCUMENTS = 20_000
MAX_TRAINING_CANDIDATES = 200_000
CONTEXT = 24
PRECISION = 0.98

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBERS = re.compile(r"[+(]{0,2}[0-9][0-9 ().+-]*")
_GROUP = re.compile(r"[+(]*[0-9]+")
_SPELLED = re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}(?: ?[\[(]at[\])] ?| ?@ ?)[\w-]{1,64}(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]{1,64}){1,8}")


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(2 * int(d) - 9 * (d > "4") for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; looks outward from each @, so long words cost no retries."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and (c := text[start - 1]).isascii() and (c.isalnum() or c in "._%+-"):
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def _valid(kind: int, text: str) -> bool:
    if kind == 1:
        return all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in text.split(".")))
    digits = _digits(text)
    return 12 <= len(digits) <= 19 and passes_luhn(digits) if kind == 2 else 9 <= len(digits) <= 15


def exact_spans(text: str) -> list[Span]:
    """Spans that match a kind's pattern and pass its check, by start and kind."""
    spans = [Span(a, 0, b) for a, b in _emails(text)]
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        spans += [Span(m.start(), kind, m.end()) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return sorted(spans)


def proposals(text: str) -> list[Span]:
    """Overlapping candidates of every kind, many of them wrong.

    Runs of numbers are cut at every group of digits, so a card or phone number
    that stands next to another number is proposed on its own. Spelled-out
    addresses (``name (at) host (dot) org``) count as emails.
    """
    spans = [Span(m.start(), 0, m.end()) for m in _SPELLED.finditer(text)] if "@" in text or "at)" in text or "at]" in text else []
    for run in _NUMBERS.finditer(text):
        if run.end() - run.start() < 7:
            continue
        groups = [(g.start(), g.end()) for g in _GROUP.finditer(text, run.start(), run.end())]
        for i, (start, _) in enumerate(groups):
            for _, end in groups[i:i + 6]:
                if end - start > 32:
                    break
                part = text[start:end]
                n = len(_digits(part))
                if re.fullmatch(r"[0-9]{1,4}(\.[0-9]{1,4}){3}", part):
                    spans.append(Span(start, 1, end))
                elif 12 <= n <= 19 and part[0] not in "+(":
                    spans.append(Span(start, 2, end))
                elif 9 <= n <= 15:
                    spans.append(Span(start, 3, end))
    return spans


def span_features(text: str, span: Span) -> list[float]:
    """Format of a candidate and what stands around it."""
    start, kind, end = span
    part, before, after = text[start:end], text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]
    digits, groups = _digits(part), re.findall("[0-9]+", part) or [""]
    side = lambda c: 0 if not c or c.isspace() else 1 if c.isalpha() else 2 if c.isdigit() else 3
    return [
        kind, end - start, len(digits), len(groups), len(groups[0]), len(groups[-1]), part[-1].isalpha(), part.count(" "), part.count("-"), part.count("."),
        part.count("(") - part.count(")"), part.count("("), part[0] == "+", part.count("@"),
        kind in (1, 2) and _valid(kind, part), len(set(digits)), side(before[-1:]), side(after[:1]),
        len(_digits(before[-8:])), len(_digits(after[:8])), len(before.split()[-1]) if before.split() else 0,
    ]


class Detector(NamedTuple):
    """Boosted trees over candidates, with the least score at which each kind is redacted."""

    trees: Trees | None
    least: tuple[float, ...]

    def spans(self, text: str) -> list[tuple[Span, bool]]:
        """All spans by start and kind, each with whether an exact pattern found it."""
        if "@" not in text and not _NUMBERS.search(text) and "at)" not in text and "at]" not in text:
            return []
        exact = exact_spans(text)
        taken = list(exact)
        if self.trees is not None and min(self.least) <= 1:
            free = [s for s in proposals(text) if not _touches(s, exact)]
            scores = self.trees.predict(np.array([span_features(text, s) for s in free], float)) if free else []
            for score, span in sorted(zip(scores, free), key=lambda x: (-x[0], x[1])):
                if score >= self.least[span.kind] and not _touches(span, taken):
                    taken.append(span)
        known = set(exact)
        return [(s, s in known) for s in sorted(taken)]


def _touches(span: Span, others: list[Span]) -> bool:
    return any(o.start < span.end and span.start < o.end for o in others)


def _thresholds(scores: np.ndarray, truth: np.ndarray, kinds: np.ndarray) -> tuple[float, ...]:
    """Per kind, the lowest score above which the wanted precision holds; above 1 where none does."""
    least = []
    for kind in range(len(KINDS)):
        s, y = scores[kinds == kind], truth[kinds == kind]
        order = np.argsort(-s, kind="stable")
        right = np.cumsum(y[order]) / (np.arange(len(s)) + 1)
        last = np.append(np.diff(s[order]) != 0, True)[:len(s)]
        good = np.flatnonzero((right >= PRECISION) & last & (np.arange(len(s)) >= 19))
        least.append(float(max(s[order][good[-1]], 0.5)) if len(good) else 2.0)
    return tuple(least)


def other_forms(kind: int, match: str) -> list[tuple[str, int]]:
    """An exact match as the patterns do not know it, and its digits in other uses.

    Each comes with how many of its first characters are personal data.
    """
    if kind == 0:
        name, host = match.rsplit("@", 1)
        forms = [f"{name} (at) {host.replace('.', ' (dot) ')}", f"{name}[at]{host.replace('.', '[dot]')}", f"{name} (at) {host}", f"{name} @ {host}"]
        return [*[(f, len(f)) for f in forms], (f"{len(name)} @ {len(host)}.50", 0)]
    digits = _digits(match)
    threes = lambda d: " ".join(d[i:i + 3] for i in range(0, len(d), 3))
    wrong = [threes(digits + digits[::-1]), f"{digits[0]}.{digits[1:]}"]
    right = []
    if kind == 3:
        groups = re.findall("[0-9]+", match)
        local = groups[1:] if len(digits) - len(groups[0]) >= 9 else groups
        if len(local) > 1:
            right = [match[1:], f"({local[0]}) {'-'.join(local[1:])}", *[c.join(local) for c in "-. "]]
        wrong += [digits, threes(digits[:9]), f"{digits[0]} {threes(digits[:9])}", f"{digits[:5]}.{digits[5:]}",
                  f"20{digits[1:3]}-0{digits[3]}-1{digits[4]} 1{digits[5]}:00", f"978-{digits[1]}-{digits[2:4]}-{digits[3:9]}-{digits[0]}"]
    beside = [f"{match} {digits[::-1][:n]}" for n in (3, 6)] if kind > 1 else []
    return [*[(f, len(f)) for f in right], *[(f, 0) for f in wrong], *[(f, len(match)) for f in beside]]


def _plausible(text: str, span: Span) -> bool:
    """Whether a candidate that no pattern matched may still be personal data."""
    part = text[span.start:span.end]
    if span.kind == 0:
        return part[-1].isalpha()
    if text[max(0, span.start - 1):span.start].isalnum() or text[span.end:span.end + 1].isalnum():
        return False
    if span.kind < 3:
        return _valid(span.kind, part)
    groups = re.findall("[0-9]+", part)
    return part[0] == "+" or len(groups) > 1 and len(groups[-1]) > 2


def labelled_candidates(text: str) -> list[list[float]]:
    """Training rows of one text: 1 or 0 for right or wrong, then the candidate's features.

    Right are candidates that equal an exact match. Wrong are those that only
    overlap one, and those whose format rules them out. Other candidates may
    be just what the patterns miss, so they get no label. Each exact match is
    also put into other forms where it stands (see ``other_forms``).
    """
    exact = exact_spans(text)
    known = set(exact)
    rows = [[float(s in known), *span_features(text, s)] for s in proposals(text)
            if s in known or _touches(s, exact) or not _plausible(text, s)]
    for start, kind, end in exact:
        before, after = text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]
        for form, length in other_forms(kind, text[start:end]):
            made, at = before + form + after, len(before)
            right, place = Span(at, kind, at + length), Span(at, kind, at + len(form))
            rows += [[float(s == right), *span_features(made, s)] for s in proposals(made) if _touches(s, [place])]
    return rows


def fit_detector(docs: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS,
                 max_candidates: int = MAX_TRAINING_CANDIDATES) -> Detector:
    """Fit the trees and their thresholds on labelled candidates of a sample of ``docs``.

    The sample is about ``max_documents`` documents and at most
    ``max_candidates`` candidates in them, both picked by hash, so every run
    learns the same. Half of them fit the trees; the other half set the
    thresholds, at a precision of 98 %. A kind without exact matches in the
    sample is found by its pattern alone.
    """
    def label(batches):
        for batch in batches:
            rows = [row for text in batch.column(0).to_pylist() for row in labelled_candidates(text or "")]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64()))], ["row"])

    sample = hashed_sample(docs, "doc_id", max_documents).select(F.col("text").cast("string").alias("text"))
    found = sample.mapInArrow(label, "row array<double>").orderBy(F.xxhash64("row"), "row").limit(max_candidates)
    rows = sorted(r[0] for r in found.collect())
    if not rows:
        return Detector(None, (2.0,) * len(KINDS))
    data = np.array(rows)
    fit, rest = data[::2], data[1::2]
    trees = Trees(fit[:, 1:], fit[:, 0])
    return Detector(trees, _thresholds(trees.predict(rest[:, 1:]), rest[:, 0], rest[:, 1].astype(int)))


def personal_spans(docs: DataFrame, detector: Detector) -> DataFrame:
    """Each document's ``spans``: kind, start, end (code points, end exclusive) and whether a pattern found it.

    Spans are ordered by start, then by kind in the order of ``KINDS``. Null,
    empty and clean texts have an empty list. Repeated rows are each searched;
    other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(detector)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("exact", pa.bool_())]))

    def find(batches):
        for batch in batches:
            spans = [[(KINDS[s.kind], s.start, s.end, exact) for s, exact in shared.value.spans(t or "")]
                     for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        find, "doc_id long, spans array<struct<kind: string, start: long, end: long, exact: boolean>>")


def redacted(docs: DataFrame, detector: Detector) -> DataFrame:
    """``docs`` with each span of ``text`` replaced by its kind in brackets, like ``[EMAIL]``.

    Spans that overlap are replaced together, by the first one's kind. Other
    columns, null texts and clean texts stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(detector)

    @F.pandas_udf("string")
    def clean(texts):
        return texts.map(lambda t: t if t is None else _without(t, [s for s, _ in shared.value.spans(t)]))

    return docs.withColumn("text", clean(F.col("text").cast("string")))


def _without(text: str, spans: list[Span]) -> str:
    out, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents: exact matches per kind and their digest, and all spans found."""
    docs = table(spark, root, "documents")
    found = personal_spans(docs, fit_detector(docs))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    exact = F.filter("spans", lambda s: s.exact)
    kinds = F.transform(exact, lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(exact), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
