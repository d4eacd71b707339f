"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns find the plain cases, which are always reported. Generators with a
high recall then propose further spans that may overlap: single numbers inside a
row of numbers, written-out addresses, phone numbers without a country code.
Boosted trees judge these by format and context. They learn from what the strict
patterns accept and reject, also in the looser spellings, and each kind's threshold is
the lowest that keeps the wanted precision on rows the trees have not seen.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from spinlog.llm import boosting, corpus

KINDS = ("email", "ip", "card", "phone")
#: Documents that the trees learn from, and the precision wanted of what they add.
SAMPLE, PRECISION = 20_000, 0.98
#: Spans of one text that are judged in one go, so that a long text needs little memory.
JUDGED_AT_ONCE = 8_192
#: Texts that are held as Python strings at once; Spark hands over far more.
TEXTS_AT_ONCE = 500

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_GROUP = re.compile(r"[0-9]+")
_LOCAL_PHONE = re.compile(r"(?<![0-9+(])(?:\([0-9]{2,5}\)|[0-9]{2,5})[\x20.-][0-9]{3,4}[\x20.-][0-9]{4}(?![0-9])")
_SPELLED = re.compile(r"[A-Za-z0-9._%+-]{1,64}\s?[\[(]at[\])]\s?[A-Za-z0-9-]{1,63}(?:(?:\.|\s?[\[(]dot[\])]\s?)[A-Za-z0-9-]{1,63}){1,5}")
_AT = re.compile(r"\s?(?:@|[\[(]at[\])])\s?")
_DOT = re.compile(r"\s?[\[(]dot[\])]\s?")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")
_WORD = re.compile(r"[^\w]*(\w+)")
_CUES = re.compile(r"(?i)card|visa|tel|phone|call|fax|mail|contact|addr")


class Span(NamedTuple):
    kind: int
    start: int
    end: int


def luhn(digits: str) -> bool:
    """The check sum that card numbers carry."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_GROUP.findall(text))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local part, ``@`` and domain; looks only around each ``@``, so no text is slow."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def matches(text: str) -> Iterator[tuple[Span, bool]]:
    """Leftmost matches of each kind's pattern, and whether they pass the kind's check."""
    yield from ((Span(0, *x), True) for x in _emails(text))
    if not _GROUP.search(text):
        return
    for m in _IP.finditer(text):
        yield Span(1, *m.span()), all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = _digits(m[0])
            yield Span(2, *m.span()), 12 <= len(digits) <= 19 and luhn(digits)
    if "+" in text:
        for m in _PHONE.finditer(text):
            yield Span(3, *m.span()), 9 <= len(_digits(m[0])) <= 15


def proposals(text: str, found: list[tuple[Span, bool]]) -> Iterator[Span]:
    """Spans that the strict patterns miss: parts of rejected card rows, and looser spellings."""
    for span, passed in found:
        if span.kind == 2 and not passed:
            groups = [m.span() for m in _GROUP.finditer(text, span.start, span.end)]
            for i in range(len(groups)):
                size = 0
                for start, end in itertools.islice(groups, i, i + 19):
                    size += end - start
                    if size > 19:
                        break
                    if size >= 12 and (groups[i][0], end) != span[1:]:
                        yield Span(2, groups[i][0], end)
    if "at)" in text or "at]" in text:
        yield from (Span(0, *m.span()) for m in _SPELLED.finditer(text))
    if found or _GROUP.search(text):
        yield from (Span(3, *m.span()) for m in _LOCAL_PHONE.finditer(text))


def features(text: str, span: Span) -> list[float]:
    """Format of the span and what stands around it."""
    body, digits = text[span.start : span.end], _digits(text[span.start : span.end])
    groups = [len(g) for g in _GROUP.findall(body)] or [0]
    before, after = text[max(0, span.start - 24) : span.start], text[span.end : span.end + 24]
    return [
        *(float(span.kind == k) for k in range(4)), len(digits), len(groups), max(groups), min(groups),
        float(luhn(digits)), float(digits[:1] or -1), len(body) - len(digits),
        float(before[-1:].isalnum()), float(after[:1].isalnum()), len(_digits(before[-6:])), len(_digits(after[:6])),
        float(bool(_CUES.search(before))),
        float(span.kind == 0 and bool(_HOST.fullmatch(_DOT.sub(".", _AT.split(body)[-1])))),
    ]


def respelled(text: str, found: list[tuple[Span, bool]]) -> Iterator[tuple[int, float, list[float]]]:
    """Kind, truth and features of cases in looser spellings, made from the text's plain ones.

    True are addresses written out and phone numbers without their country code. False
    are an ``@`` or ``[at]`` that no host follows, and parts of longer rows of numbers.
    """
    def case(kind: int, good: float, at: Span, body: str, start: int = 0, end: int | None = None):
        before = text[max(0, at.start - 24) : at.start]
        own = Span(kind, len(before) + start, len(before) + (len(body) if end is None else end))
        return kind, good, features(before + body + text[at.end : at.end + 24], own)

    for span, passed in found:
        body = text[span.start : span.end]
        if span.kind == 0:
            name, host = body.split("@", 1)
            yield case(0, 1.0, span, f"{name} [at] {host.replace('.', ' [dot] ')}")
            yield case(0, 1.0, span, f"{name}(at){host}")
            word = _WORD.match(text, span.end)
            if word:
                yield case(0, 0.0, Span(0, span.start, word.end()), f"{name} [at] {word[1]}")
                yield case(0, 0.0, Span(0, span.start, word.end()), f"{name}@{word[1]}")
        elif span.kind == 2:
            row = re.sub("([0-9]{4})(?=[0-9])", r"\1 ", _digits(body)[:19])
            for first in (0, 5):
                part = _LOCAL_PHONE.match(row, first)
                if part:
                    yield case(3, 0.0, span, row, *part.span())
        elif span.kind == 3 and passed:
            part = _LOCAL_PHONE.search(body)
            if part:
                yield case(3, 1.0, span, body[part.start() :], 0, part.end() - part.start())


class Model(NamedTuple):
    trees: boosting.Trees
    thresholds: tuple[float, ...]

    def find(self, text: str) -> tuple[list[Span], list[Span]]:
        """The plain spans, and all spans; both by start, then kind."""
        found = list(matches(text))
        base = sorted((s for s, passed in found if passed), key=lambda s: (s.start, s.kind))
        used = bytearray(len(text))
        for span in base:
            used[span.start : span.end] = bytes([1]) * (span.end - span.start)
        likely: list[tuple[float, Span]] = []
        free = (s for s in proposals(text, found) if used.find(1, s.start, s.end) < 0)
        for some in itertools.batched(free, JUDGED_AT_ONCE):
            p = self.trees.probability(np.array([features(text, s) for s in some]))
            likely += [(x, s) for x, s in zip(p.tolist(), some, strict=True) if x >= self.thresholds[s.kind]]
        taken = []
        for _, span in sorted(likely, key=lambda x: -x[0]):
            if used.find(1, span.start, span.end) < 0:
                taken.append(span)
                used[span.start : span.end] = bytes([1]) * (span.end - span.start)
        if taken:
            return base, sorted(base + taken, key=lambda s: (s.start, s.kind))
        return base, base


def fit(docs: DataFrame, sample: int = SAMPLE) -> Model:
    """Trees and thresholds from about ``sample`` documents, chosen by a hash of their text.

    A kind that the sample shows no rejected or no accepted cases of gets no additions.
    """
    texts = docs.select("text").where(F.col("text").rlike("[0-9@]"))
    total = texts.count()

    def examples(batches):
        for pdf in batches:
            rows = []
            for text in pdf["text"]:
                found = list(matches(text))
                rows += [(s.kind, float(passed), features(text, s)) for s, passed in found]
                rows += [(2, float(luhn(_digits(text[s.start : s.end]))), features(text, s))
                         for s in proposals(text, found) if s.kind == 2]
                rows += respelled(text, found)
            yield pd.DataFrame(rows, columns=["kind", "good", "x"])

    share = min(1.0, sample / max(total, 1))
    rows = (texts.where(corpus.sampled(F.col("text"), share)).dropDuplicates()
            .mapInPandas(examples, "kind int, good double, x array<double>").toPandas())
    if rows.empty:
        return Model(boosting.Trees(), (2.0,) * 4)
    x, good, kind = np.array(rows.x.tolist()), rows.good.to_numpy(), rows.kind.to_numpy()
    order = np.lexsort((*x.T, kind, good))
    x, good, kind = x[order], good[order], kind[order]
    part = np.arange(len(x)) % 2 == 0
    unseen = boosting.fit(x[part], good[part]).probability(x[~part])
    thresholds = []
    for k in range(4):
        own = kind[~part] == k
        p, y = unseen[own], good[~part][own]
        down = np.argsort(-p, kind="stable")
        precision = np.cumsum(y[down]) / np.arange(1, len(y) + 1)
        enough = np.flatnonzero(precision >= PRECISION)
        thresholds.append(float(max(0.5, p[down][enough[-1]])) if len(enough) and y.min() < y.max() else 2.0)
    return Model(boosting.fit(x, good), tuple(thresholds))


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def _in_parts(texts: pa.Array, change: Callable[[list[str | None]], pa.Array]) -> pa.Array:
    """``change`` applied to a few texts at a time, so that little memory is taken beside the column itself."""
    parts = range(0, max(1, len(texts)), TEXTS_AT_ONCE)
    return pa.concat_arrays([change(texts.slice(at, TEXTS_AT_ONCE).to_pylist()) for at in parts])


def found(model: Model, text: Column) -> Column:
    """Struct of the number of plain spans of each kind, and plain and all spans as text."""
    @F.arrow_udf(", ".join(f"n_{k} long" for k in KINDS) + ", base string, spans string")
    def find(texts: pa.Array) -> pa.Array:
        return _in_parts(texts, listed)

    def listed(texts: list[str | None]) -> pa.Array:
        rows = []
        for text in texts:
            base, spans = model.find(text or "")
            counts = np.bincount([s.kind for s in base], minlength=4).tolist()
            rows.append((*counts, _listed(base), _listed(spans)))
        names = [*(f"n_{k}" for k in KINDS), "base", "spans"]
        kinds = [pa.int64()] * 4 + [pa.string()] * 2
        columns = zip(*rows, strict=True) if rows else [[]] * 6
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

    return find(text)


def redacted(model: Model, text: Column) -> Column:
    """The text with each span replaced by its kind in brackets. Null stays null."""
    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return _in_parts(texts, replaced)

    def replaced(texts: list[str | None]) -> pa.Array:
        out = []
        for text in texts:
            parts, at = [], 0
            for span in model.find(text)[1] if text else ():
                if span.end > at:
                    parts += [text[at : span.start], f"[{KINDS[span.kind].upper()}]"] if span.start >= at else []
                    at = span.end
            out.append("".join(parts) + text[at:] if parts else text)
        return pa.array(out, pa.string())

    return redact(text)


def report(docs: DataFrame, model: Model) -> DataFrame:
    """Personal data of every row of ``docs``; a null text has none."""
    return docs.select("doc_id", found(model, F.col("text")).alias("_f")).select(
        "doc_id", *(F.col(f"_f.n_{k}") for k in KINDS),
        F.sha2(F.encode("_f.base", "UTF-8"), 256).alias("base_sha256"), F.col("_f.spans"))


def report_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    docs = corpus.read(spark, data_dir, "documents")
    return report(docs, fit(docs))
