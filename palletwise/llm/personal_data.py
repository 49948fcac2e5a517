"""Personal data and credentials in text, by weak supervision.

Four kinds follow fixed rules: email, ip, card and phone. Everything else that looks unlike prose is a
candidate. Cheap labelers (patterns, a gazetteer of key prefixes, words before the candidate) vote for or
against each candidate or abstain. No labelled spans exist, so expectation-maximisation over the
votes of the whole corpus estimates how reliable each labeler is, and its posteriors train a logistic
classifier on the candidate's shape and the words before it. The classifier alone decides, so it also finds secrets for
which no labeler votes. Candidates that it accepts are added as kind ``secret``.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palletwise.llm import storage

KINDS = ["email", "ip", "card", "phone"]
SECRET = "secret"

_HINT = re.compile("[0-9@]")
# The email pattern from its @ on. The part before it is found backwards, so long words stay cheap.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_ODD_WORD = re.compile(r"[^\s\"'<>()\[\]{},;]*[0-9@][^\s\"'<>()\[\]{},;]*")


def luhn(digits: str) -> bool:
    """The check sum of payment cards."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            yield start, m.end()
            last = m.end()


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """Emails, addresses, cards and phones by their rules, each leftmost and without overlap in its kind."""
    if not _HINT.search(text):
        return []
    out = [("email", *s) for s in _emails(text)]
    if not _DIGIT.search(text):
        return out
    out += [("ip", *m.span()) for m in _ADDRESS.finditer(text)
            if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", *m.span()))
    return out + [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_DIGIT.findall(m[0])) <= 15]


# Starts of access keys that large services hand out.
KEY_STARTS = ("AKIA", "ASIA", "ghp_", "gho_", "glpat-", "xoxb-", "xoxp-", "sk_live_", "sk_test_", "AIza", "eyJ")
#: Words that announce a credential or an identity number.
ANNOUNCED = re.compile(r"(?i)(?:password|passwd|pwd|secret|token|api[_ -]?key|access[_ -]?key|passport|ssn|iban|pin)\W{0,4}$")
#: Words before numbers that tell nothing about a person.
HARMLESS = re.compile(r"(?i)(?:version|license|licence|chapter|page|figure|table|section|year|by(?:-[a-z]{2}){0,2})\W{0,2}$")


#: Web addresses, versions, dates and times are no candidates, however odd they look.
_FORMAL = re.compile(r"(?i)(?:[a-z]+://|www\.).*|v?[0-9]+(?:\.[0-9]+)+(?:[-+.]?[a-z]{1,5}[.-]?[0-9]{0,3})?"
                     r"|[0-9]{1,4}(?:[-./:][0-9]{1,4}){1,3}(?:T[0-9:.]+(?:Z|[+-][0-9:]+)?)?")


def votes(text: str, start: int, end: int) -> tuple[int, ...]:
    """One vote per labeler: 1 for a secret, -1 against, 0 for none."""
    word, before = text[start:end], text[max(0, start - 24):start]
    name, _, value = word.rpartition("=")
    value = value or word
    return (
        1 if value.startswith(KEY_STARTS) else 0,
        1 if ANNOUNCED.search(before) or ANNOUNCED.search(f"{name[-24:]}=" if name else "") else 0,
        1 if re.fullmatch(r"[0-9a-f]{16,}|[A-Z0-9]{16,}", value) and re.search("[A-Za-z]", value) else 0,
        -1 if HARMLESS.search(before) else 0,
        -1 if re.fullmatch(r"[0-9.,:/%-]+", value) else 0,
        -1 if re.fullmatch(r"[A-Za-zÀ-ÿ]*[0-9]{0,3}[A-Za-zÀ-ÿ]?", value) else 0,
    )


def shape(text: str, start: int, end: int) -> tuple[int, ...]:
    """Properties of the candidate and of the words before it, each 0 or 1."""
    word, before = text[start:end], text[max(0, start - 24):start]
    digits = sum(c in "0123456789" for c in word)
    changes = sum((a in "0123456789") != (b in "0123456789") for a, b in zip(word, word[1:]))
    return (1, int(len(word) >= 12), int(len(word) >= 16), int(0 < digits < len(word)), int(changes >= 3),
            int(changes >= 6), int(digits * 4 >= len(word)), int("=" in word), int(word.upper() == word),
            int(bool(ANNOUNCED.search(before))), int(bool(HARMLESS.search(before))))


def candidates(text: str, taken: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Words with a digit or @ that no fixed span touches. An address counts only if a credential is one of its parameters."""
    taken = sorted((s, e) for _, s, e in taken)
    at = 0
    for m in _ODD_WORD.finditer(text) if _HINT.search(text) else ():
        start, end = m.start(), m.start() + len(m[0].rstrip(".:!?"))
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if (start < end and not any(s < end and e > start for s, e in taken[at:at + 4])
                and (not _FORMAL.fullmatch(text, start, end) or ANNOUNCED.search(text[start:end].rpartition("=")[0][-24:]))):
            yield start, end


class Model(NamedTuple):
    reliability: list[tuple[float, float]]
    weights: list[float]


def _patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[tuple, int] = {}
        for value in batch.column(0):
            text = value.as_py() or ""
            for s, e in candidates(text, fixed_spans(text)):
                key = votes(text, s, e), shape(text, s, e)
                counts[key] = counts.get(key, 0) + 1
        if counts:
            yield pa.record_batch([pa.array([v for v, _ in counts], pa.list_(pa.int32())),
                                   pa.array([x for _, x in counts], pa.list_(pa.int32())),
                                   pa.array(counts.values(), pa.int64())], names=["votes", "shape", "n"])


def train(docs: DataFrame, text: str = "text") -> Model:
    """Estimate the labelers' reliability and train the classifier on all candidates of the corpus.

    Only the counts of vote and shape patterns reach the driver: at most 2 ** 17 of them, however many texts.
    """
    rows = (docs.select(F.col(text).cast("string")).mapInArrow(_patterns, "votes array<int>, shape array<int>, n long")
            .groupBy("votes", "shape").agg(F.sum("n").alias("n")).orderBy("votes", "shape").collect())
    labelers, parts = len(votes("", 0, 0)), len(shape("", 0, 0))
    v = np.array([r.votes for r in rows], float).reshape(-1, labelers)
    x = np.array([r["shape"] for r in rows], float).reshape(-1, parts)
    n = np.array([r.n for r in rows], float)
    # chance that a labeler votes at all, given a secret (row 1) or not (row 0); start from its direction
    toward = np.array([1, 1, 1, -1, -1, -1])
    rate = np.where(toward > 0, [[0.05], [0.6]], [[0.6], [0.05]])
    prior, voted = 0.5, v != 0
    secret = np.full(len(n), prior)
    for _ in range(100 if len(n) else 0):
        chance = [np.where(voted, r, 1 - r).prod(axis=1) for r in rate]
        secret = prior * chance[1] / (prior * chance[1] + (1 - prior) * chance[0])
        for k, share in enumerate((1 - secret, secret)):
            rate[k] = ((n * share) @ voted + 0.5) / ((n * share).sum() + 1)
        prior = min(0.99, max(0.01, (n @ secret + 1) / (n.sum() + 2)))
    w = np.zeros(parts)
    scale = n / max(n.sum(), 1) * 1000
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (scale * p * (1 - p))[:, None]).T @ x + np.eye(parts), x.T @ (scale * (secret - p)) - w)
        w += np.clip(step, -3, 3)
    weights = [math.log(max(b, 1e-3) / max(a, 1e-3)) for a, b in rate.T]
    return Model([(float(t), float(g)) for t, g in zip(toward, weights)], w.tolist())


def spans(text: str, model: Model) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """The spans by fixed rules, and the secrets that the classifier accepts."""
    fixed = fixed_spans(text)
    added = [(SECRET, s, e) for s, e in candidates(text, fixed) if sum(w * f for w, f in zip(model.weights, shape(text, s, e))) > 0]
    return fixed, added


def _written(found: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{s}:{e}" for kind, s, e in found)


def find(docs: DataFrame, identifier: str = "doc_id", text: str = "text") -> DataFrame:
    """All personal data in every whole text.

    Returns a row per input row: ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base`` (the fixed
    spans) and ``spans`` (with the added ones), written ``kind:start:end`` in code points, end
    exclusive, by kind and start. Null and empty texts have none.
    """
    model = train(docs, text)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, base, full = [], [], []
            for value in batch.column(1):
                fixed, added = spans(value.as_py() or "", model)
                counts.append([sum(kind == k for k, _, _ in fixed) for kind in KINDS])
                base.append(_written(fixed))
                full.append(_written(fixed + added))
            if base:
                yield pa.record_batch([batch.column(0), *(pa.array(c, pa.int64()) for c in zip(*counts)),
                                       pa.array(base, pa.string()), pa.array(full, pa.string())],
                                      names=["doc_id", *(f"n_{k}" for k in KINDS), "base", "spans"])

    plain = docs.select(F.col(identifier).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return plain.mapInArrow(mark, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base string, spans string")


def masked(text: Column, model: Model) -> Column:
    """The text with every span replaced by its kind in angle brackets; nulls stay null."""
    @F.arrow_udf("string")
    def mask(column: pa.Array) -> pa.Array:
        out = []
        for value in column:
            body = value.as_py()
            parts, at = [], 0
            for kind, s, e in sorted(sum(spans(body or "", model), []), key=lambda x: x[1:]):
                if s >= at:
                    parts += [body[at:s], f"<{kind}>"]
                at = max(at, e)
            out.append(body if not parts else "".join([*parts, body[at:]]))
        return pa.array(out, pa.string())

    return mask(text.cast("string"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of personal data in all documents."""
    return find(storage.read(spark, folder)).withColumn("base_sha256", F.sha2("base", 256)).select(
        "doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", "spans")
