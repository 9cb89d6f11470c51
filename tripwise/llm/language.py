"""Identify languages by fusing what a text, its markup, its address and its host say."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.storage import saved, table
from tripwise.llm.texts import slices

BUCKETS = 1 << 13
MAX_TRAINING_DOCUMENTS = 5000
#: A label on fewer documents names no language of its own, unless these are 1 in 1,000 of a small table.
ENOUGH_DOCUMENTS = 10
#: A text counts as so many independent letter triples at most, as neighbours repeat each other.
EVIDENCE = 60.0
#: Rows' worth of trust in the wider group when a host, domain, suffix or label is rare.
SMOOTHING = 5.0

_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower()], np.uint8)


def _triples(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A bucket for each run of three letters or spaces, and each row's first one."""
    text = _LETTERS[raw].astype(np.uint32)
    code = text[:-2] * np.uint32(65536) + text[1:-1] * np.uint32(256) + text[2:] if len(text) > 2 else text[:0]
    at = np.flatnonzero((code & np.uint32(0xFFFF)) != 0x2020)
    row_end = offsets[np.searchsorted(offsets, at, "right")]
    at = at[at + 3 <= row_end]
    return (code[at] * np.uint32(2654435761) >> np.uint32(19)).astype(np.int64), np.searchsorted(at, offsets)


class TextModel:
    """Naive Bayes over letter triples: log-probabilities per language and bucket."""

    def __init__(self, counts: dict[str, np.ndarray]):
        counts = counts or {"und": np.zeros(BUCKETS)}
        self.languages = sorted(counts)
        table = np.array([counts[k] for k in self.languages], float).reshape(len(counts), BUCKETS) + 0.5
        self.logs = np.log(table / table.sum(1, keepdims=True)).T

    def evidence(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's number of letters' bytes and its log-likelihood per language."""
        codes, rows = _triples(raw, offsets)
        # One language at a time: a table of all triples and languages would outgrow the text many times over.
        sums = np.empty((len(rows) - 1, len(self.languages)))
        for k in range(len(self.languages)):
            sums[:, k] = np.diff(np.concatenate(([0.0], np.cumsum(self.logs[codes, k])))[rows])
        letters = np.concatenate(([0], np.cumsum(_LETTERS[raw] != 32)))
        damp = np.minimum(1, EVIDENCE / np.maximum(np.diff(rows), 1))
        return np.diff(letters[offsets]), sums * damp[:, None]


def fit_text_model(docs: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS) -> TextModel:
    """Learn the languages named in ``lang`` from about ``max_documents`` documents of each.

    Every language with ``ENOUGH_DOCUMENTS`` is learned, however small its part
    of the table. The counts are summed up on the cluster. If no document names a language, the only one is ``und``
    (undetermined).
    """
    def count(batches):
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for first, raw, offsets in slices(batch.column(1)):
                codes, rows = _triples(raw, offsets)
                for k, (a, b) in enumerate(zip(rows[:-1], rows[1:])):
                    total[langs[first + k]] = total.get(langs[first + k], 0) + np.bincount(codes[a:b], minlength=BUCKETS)
        for lang, found in total.items():
            bucket = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(bucket), pa.string()), pa.array(bucket), pa.array(found[bucket])],
                                             ["lang", "bucket", "n"])

    labelled = docs.where("text is not null").select("doc_id", _code(F.col("lang")), "text").where("lang != ''")
    found = saved(labelled.groupBy("lang").count())
    enough = min(ENOUGH_DOCUMENTS, (found.agg(F.sum("count")).first()[0] or 0) / 1000)
    shares = [F.lit(x) for lang, n in found.where(F.col("count") >= enough).collect() for x in (lang, int(min(1, max_documents / n) * (1 << 30)))]
    if not shares:
        return TextModel({})
    picked = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) < F.create_map(*shares)[F.col("lang")]
    sums = (labelled.where(picked).select("lang", "text").mapInArrow(count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    counts: dict[str, np.ndarray] = {}
    for lang, bucket, n in zip(*(sums[c].to_pylist() for c in ("lang", "bucket", "n"))):
        counts.setdefault(lang, np.zeros(BUCKETS))[bucket] = n
    return TextModel(counts)


def _code(language: Column) -> Column:
    """``en`` for ``EN-us``."""
    return F.lower(F.regexp_extract(language, "[A-Za-z]+", 0)).alias("lang")


def _normalized(values: list[Column]) -> list[Column]:
    total = sum(values[1:], values[0])
    return [v / total for v in values]


def identified(rows: DataFrame, model: TextModel, keys: list[str]) -> DataFrame:
    """The most probable language of each row, with the evidence weighed by Bayes' rule.

    ``rows`` has the ``keys`` to return and ``text``, ``declared`` (the language
    that the markup or the source states) and ``host``. The text's likelihood is
    multiplied by those of the declared language and of the host's suffix, and
    by the host's prior. All three are learned from all rows by grouped sums of
    what the texts alone say: how often a text in each language bears that
    label or suffix, and how the host's other texts are spread. A host with few
    rows leans on its domain, and the domain on the whole table.

    Returns ``keys``, ``language``, ``confidence`` (its posterior probability)
    and ``accepted``. A text without letters (null and empty ones too) is not
    accepted, nor one whose best language has a probability below one half. A
    missing label or host adds no evidence. Repeated rows are each judged;
    other columns are ignored.
    """
    shared, languages = rows.sparkSession.sparkContext.broadcast(model), model.languages
    span = range(len(languages))

    def read(batches):
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            for first, raw, offsets in slices(column):
                n, logs = shared.value.evidence(raw, offsets)
                kept = [batch.column(k).slice(first, len(n)) for k in range(batch.num_columns - 1)]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(n), pa.array(list(logs), pa.list_(pa.float64()))],
                                                 [*batch.schema.names[:-1], "n", "logs"])

    host = F.coalesce(F.lower("host"), F.lit(""))
    source = rows.select(*keys, _code(F.coalesce("declared", F.lit(""))).alias("declared"), host.alias("host"),
                         F.col("text").cast("string").alias("text"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema[:-1])
    heard = source.mapInArrow(read, f"{kinds}, n long, logs array<double>")
    top = F.array_max("logs")
    own = _normalized([F.exp(F.col("logs")[i] - top) for i in span])
    heard = saved(heard.withColumn("own", F.when(F.col("n") > 0, F.array(*own)).otherwise(F.array(*[F.lit(0.0)] * len(languages)))))

    totals = lambda name, column: [F.sum(F.col(column)[i]).alias(f"{name}{i}") for i in span]
    sites = saved(heard.groupBy("declared", "host").agg(*totals("s", "own"))
                  .withColumn("suffix", F.element_at(F.split("host", r"\."), -1))
                  .withColumn("domain", F.regexp_extract("host", r"[^.]*\.?[^.]*$", 0)))
    everywhere = sites.agg(*[F.sum(f"s{i}").alias(f"all{i}") for i in span]).first()
    share = (np.array(everywhere, float) if everywhere[0] is not None else np.zeros(len(languages))) + 1
    share = share / share.sum()
    each = sites
    for name, group in (("declared", "d"), ("suffix", "x"), ("host", "h"), ("domain", "m")):
        sites = sites.join(each.groupBy(name).agg(*[F.sum(f"s{i}").alias(f"{group}{i}") for i in span]), name)
    sites = sites.select("declared", "host", *[F.array(*[f"{g}{i}" for i in span]).alias(g) for g in "dxhm"])

    judged = heard.join(sites, ["declared", "host"])
    others = lambda group: [F.greatest(F.col(group)[i] - F.col("own")[i], F.lit(0.0)) for i in span]
    smooth = lambda counts, wider: _normalized([c + SMOOTHING * w for c, w in zip(counts, wider)])
    plain = [F.lit(float(s)) for s in share]
    likelihood = lambda group: [v / w for v, w in zip(smooth(others(group), plain), plain)]
    judged = judged.withColumn("domain_prior", F.array(*smooth(others("m"), plain)))
    host_prior = smooth(others("h"), [F.col("domain_prior")[i] for i in span])
    known = lambda column, values: [F.when(F.col(column) != "", v).otherwise(o) for v, o in values]
    prior = known("host", zip(host_prior, plain))
    label = known("declared", [(v, F.lit(1.0)) for v in likelihood("d")])
    suffix = known("host", [(v, F.lit(1.0)) for v in likelihood("x")])
    judged = judged.withColumn("weights", F.array(*[F.col("logs")[i] + F.log(prior[i] * label[i] * suffix[i]) for i in span]))
    best = F.array_max("weights")
    confidence = 1 / sum((F.exp(F.col("weights")[i] - best) for i in span), F.lit(0.0))
    names = F.array(*[F.lit(k) for k in languages])
    return (judged.withColumn("confidence", confidence)
            .select(*keys, F.element_at(names, F.array_position("weights", best).cast("int")).alias("language"), "confidence",
                    ((F.col("n") > 0) & (F.col("confidence") >= 0.5)).alias("accepted")))


def document_evidence(docs: DataFrame) -> DataFrame:
    """Documents as ``identified`` reads them: the stated language, and the source as the host."""
    return docs.select("doc_id", "text", F.col("lang").alias("declared"), F.col("source").alias("host"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Web pages as ``identified`` reads them: visible text, markup language and host."""
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;", " ")
    return pages.select("page_id", text.alias("text"),
                        F.regexp_extract("html", r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([A-Za-z]+)""", 1).alias("declared"),
                        F.regexp_extract("url", r"://([^/?#:]*)", 1).alias("host"))


def text_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document (``doc_id``) and of every web page (``page_id``)."""
    docs = table(spark, root, "documents")
    model = fit_text_model(docs)
    return identified(document_evidence(docs), model, ["doc_id"]).unionByName(
        identified(page_evidence(table(spark, root, "pages")), model, ["page_id"]), allowMissingColumns=True)
