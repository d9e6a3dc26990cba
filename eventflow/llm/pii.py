"""Personal data in whole texts: strict patterns, plus spans that weakly supervised labelers agree on.

Strict e-mail, IP address, card and phone patterns always count.  Looser
candidates (numbers failing a check, phone numbers without a country code,
addresses written with "(at)") get votes from pattern, checksum, gazetteer,
context and layout labelers.  Expectation-maximisation estimates how reliable
each labeler is, and a logistic classifier of spans, trained on the resulting
probabilities, decides which candidates are added.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from itertools import accumulate, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ["email", "ip", "card", "phone"]
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# a digit run is tried from its first digit only, so long runs take linear time
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SPELLED_EMAIL = re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64} ?[(\[]at[)\]] ?[\w-]{1,63}(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]{1,63})+")
LOCAL_PHONE = re.compile(r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-][0-9]{3,5}(?![\w-])")

# Endings of widely used domains, first digits of card networks, and words that announce or rule out a kind.
DOMAIN_ENDINGS = {"com", "org", "net", "edu", "gov", "io", "de", "fr", "es", "uk", "eu", "info"}
CARD_STARTS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
ANNOUNCES = [re.compile(p, re.I) for p in (
    r"\b(e-?mail|mail|contact|write)\b", r"\b(ip|host|server|address|login)\b",
    r"\b(card|visa|credit|payment|iban)\b", r"\b(phone|tel|call|mobile|fax)\b")]
RULES_OUT = re.compile(r"\b(version|order|isbn|id|no|invoice|page|section|token)\b[.:#= ]*$", re.I)

SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType()), T.StructField("base", T.BooleanType())]))
LABELERS = 5


class Candidate(NamedTuple):
    kind: int
    start: int
    end: int
    base: bool
    votes: tuple[int, ...]


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [d * 2 - 9 * (d > 4) for d in values[1::2]]) % 10 == 0


def _emails(text: str):
    """Leftmost addresses: an address starts where the run of letters before its @ does."""
    done, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1) if at > done and text[at - 1] in LOCAL else None
        if domain:
            start = at
            while start > done and text[start - 1] in LOCAL:
                start -= 1
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _in_range(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 3 or len(part) == 3 and part <= "255"


def _votes(kind: int, text: str, start: int, end: int, base: bool, checked: bool) -> tuple[int, ...]:
    span, before = text[start:end], text[max(0, start - 30):start]
    digits = re.sub("[^0-9]", "", span[:64])
    listed = (span.rpartition(".")[2].lower() in DOMAIN_ENDINGS, not span.startswith(("0", "127.")),
              digits.startswith(CARD_STARTS), 10 <= len(digits) <= 13)[kind]
    context = 1 if ANNOUNCES[kind].search(before) else -1 if RULES_OUT.search(before) else 0
    layout = (span == span.strip(".-_%+"), len(span) > 8, len(digits) in (15, 16), bool(re.search("[ ().-]", span)))[kind]
    return (1 if base else -1, 1 if checked else -1, 1 if listed else 0, context, 1 if layout else -1)


def candidates(text: str) -> list[Candidate]:
    """All strict matches (``base``) and looser candidates of a text, with their labelers' votes."""
    found = []

    def add(kind, start, end, base, checked):
        found.append(Candidate(kind, start, end, base, _votes(kind, text, start, end, base, checked)))

    for start, end in _emails(text):
        add(0, start, end, True, True)
    if "at)" in text or "at]" in text:
        for m in SPELLED_EMAIL.finditer(text):
            add(0, *m.span(), False, True)
    if re.search("[0-9]", text):
        for m in IP.finditer(text):
            valid = all(map(_in_range, m.group().split(".")))
            add(1, *m.span(), valid, valid)
        for m in CARD.finditer(text):
            digits = re.sub("[ -]", "", m.group())
            if 12 <= len(digits) <= 19:
                add(2, *m.span(), *[_luhn(digits)] * 2)
        for m in PHONE.finditer(text):
            valid = 9 <= len(re.sub("[^0-9]", "", m.group())) <= 15
            add(3, *m.span(), valid, valid)
        for m in LOCAL_PHONE.finditer(text):
            add(3, *m.span(), False, 9 <= len(re.sub("[^0-9]", "", m.group())) <= 15)
    return found


def _patterns(batches):
    """How often each combination of kind and votes occurs in a partition."""
    counts = Counter()
    for batch in batches:
        for text in batch["text"].to_pylist():
            counts.update((c.kind, *c.votes) for c in candidates(text or ""))
    keys = list(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array([k[0] for k in keys], pa.int32()), pa.array([list(k[1:]) for k in keys], pa.list_(pa.int32())),
         pa.array([counts[k] for k in keys], pa.int64())], ["kind", "votes", "n"])


def estimate_truth(votes: np.ndarray, n: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern marks personal data, by expectation-maximisation.

    ``votes`` holds -1, 0 or 1 per labeler.  Labelers are taken as independent
    given the truth; the majority vote starts the estimate.
    """
    truth = 1 / (1 + np.exp(-votes.sum(axis=1)))
    cast = votes[:, :, None] == np.array([-1, 0, 1])
    for _ in range(rounds):
        log = []
        for weight in (truth * n, (1 - truth) * n):
            rates = ((cast * weight[:, None, None]).sum(axis=0) + 1) / (weight.sum() + 3)
            log.append((cast * np.log(rates)).sum(axis=(1, 2)) + np.log((weight.sum() + 1) / (n.sum() + 2)))
        truth = 1 / (1 + np.exp(np.clip(log[1] - log[0], -50, 50)))
    return truth


def train_classifier(features: np.ndarray, truth: np.ndarray, n: np.ndarray, steps: int = 500) -> np.ndarray:
    """Weights of a logistic regression on soft labels; ``features`` ends with a column of ones."""
    weights, share = np.zeros(features.shape[1]), n / n.sum()
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-features @ weights))
        weights -= 2.0 * (features.T @ (share * (guess - truth)) + 1e-4 * weights)
    return weights


def _features(kinds: np.ndarray, votes: np.ndarray) -> np.ndarray:
    return np.concatenate([votes, np.eye(len(KINDS))[kinds], np.ones((len(votes), 1))], axis=1)


def learn_spans(docs: DataFrame, threshold: float = 0.9) -> frozenset[tuple[int, ...]]:
    """The combinations of kind and votes that the classifier trained on all of ``docs`` takes for personal data.

    There are at most ``4 * 3**5`` combinations, whatever the size of ``docs``.
    """
    rows = (docs.select("text").mapInArrow(_patterns, "kind int, votes array<int>, n long")
            .groupBy("kind", "votes").agg(F.sum("n").alias("n")).orderBy("kind", "votes").collect())
    if not rows:
        return frozenset()
    kinds, votes = np.array([r["kind"] for r in rows]), np.array([r["votes"] for r in rows], float)
    n = np.array([r["n"] for r in rows], float)
    weights = train_classifier(_features(kinds, votes), estimate_truth(votes, n), n)
    every = list(product(range(len(KINDS)), *[(-1, 0, 1)] * LABELERS))
    table = np.array(every)
    sure = _features(table[:, 0], table[:, 1:].astype(float)) @ weights > np.log(threshold / (1 - threshold))
    return frozenset(key for key, yes in zip(every, sure) if yes)


def spans_of(text: str, learned: frozenset[tuple[int, ...]]) -> list[Candidate]:
    """Strict spans and the accepted candidates that touch no other span, by start and kind."""
    found = candidates(text)
    out = sorted((c for c in found if c.base), key=lambda c: (c.start, c.kind))
    # how far the strict spans up to each one reach; added spans never overlap, so there the nearest one tells
    starts, reach = [c.start for c in out], [0, *accumulate((c.end for c in out), max)]
    added: list[tuple[int, int]] = []
    for c in found:
        if not c.base and (c.kind, *c.votes) in learned:
            at = bisect_left(added, (c.end, 0))
            if reach[bisect_left(starts, c.end)] <= c.start and (not at or added[at - 1][1] <= c.start):
                added.insert(at, (c.start, c.end))
                out.append(c)
    return sorted(out, key=lambda c: (c.start, c.kind))


def find_pii(docs: DataFrame, learned: frozenset[tuple[int, ...]], column: str = "text") -> DataFrame:
    """``docs`` with its personal data in ``spans``: kind, first and past-the-end code point, strict or added.

    Null and empty texts have no spans.  A column already named ``spans`` is replaced.
    """
    kept = [f for f in docs.schema if f.name != "spans"]
    schema = T.StructType([*kept, T.StructField("spans", SPANS)])

    def run(batches):
        for batch in batches:
            spans = [[{"kind": KINDS[c.kind], "start": c.start, "end": c.end, "base": c.base}
                      for c in spans_of(t or "", learned)] for t in batch[column].to_pylist()]
            kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())])
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), pa.array(spans, pa.list_(kind))], schema.names)

    return docs.mapInArrow(run, schema)


def mask_pii(docs: DataFrame, learned: frozenset[tuple[int, ...]]) -> DataFrame:
    """``docs`` with every personal span of ``text`` replaced by its kind in brackets, such as ``[EMAIL]``."""
    def run(batches):
        for batch in batches:
            out = []
            for text in batch["text"].to_pylist():
                parts, done = [], 0
                for c in spans_of(text or "", learned):
                    if c.end > done:
                        parts += [text[done:c.start], f"[{KINDS[c.kind].upper()}]"] if c.start >= done else []
                        done = c.end
                out.append("".join(parts) + text[done:] if parts else text)
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(out, pa.string()))

    return docs.mapInArrow(run, docs.schema)
