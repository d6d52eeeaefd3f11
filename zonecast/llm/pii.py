"""Personal data in texts: exact patterns plus a skip-chain random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers. The same
number or mailbox often appears again in a form that no pattern accepts, such as a
phone number without its plus sign. These further mentions and the pattern
matches of a text form one field: neighbours in reading order are linked weakly,
and further mentions strongly to equal or similar matches, however far apart they
are. Loopy message passing then settles on consistent labels.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.texts import bounded_slices, map_texts

KINDS = ("email", "ip", "card", "phone")
_LOCAL = r"[A-Za-z0-9._%+-]"
_EMAIL = re.compile(_LOCAL + r"+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
# A match can only start where a run of digits does; trying every digit of a long run takes too long.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_NUMBER = re.compile(r"[0-9](?:[\x20()./-]{0,3}[0-9])+")
_HANDLE = re.compile(r"[A-Za-z0-9._%+-]{5,}")

LEAST_DIGITS = 7
LOCAL_WINDOW = 256


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches, found from each @ so that plain words cost nothing."""
    done = 0
    while (at := text.find("@", done)) >= 0:
        start, window = at, LOCAL_WINDOW
        while True:
            low = max(done, at - window)
            start = low + len(text[low:at].rstrip(_LOCAL_CHARACTERS))
            if start > low or low == done:
                break
            window *= 4
        match = _EMAIL.match(text, start) if start < at else None
        if match:
            yield match.span()
        done = match.end() if match else at + 1


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of every accepted pattern match, by kind and start."""
    found = [(0, *span) for span in _emails(text)]
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((3, *m.span()))
    return found


def _key(kind: int | None, mention: str) -> str:
    """What makes two mentions the same: the digits, or the mailbox name."""
    return mention.partition("@")[0].lower() if kind == 0 else _NOT_DIGIT.sub("", mention)


def open_mentions(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, str]]:
    """(start, end, key) of long numbers and mailbox names outside all pattern matches."""
    taken = sorted((start, end) for _, start, end in spans)
    starts = np.array([s for s, _ in taken], np.int64)
    ends = np.maximum.accumulate(np.array([e for _, e in taken], np.int64)) if taken else starts

    def free(start: int, end: int) -> bool:
        before = int(np.searchsorted(starts, end)) - 1
        return before < 0 or ends[before] <= start

    found = []
    if _DIGIT.search(text):
        for m in _NUMBER.finditer(text):
            if m.end() - m.start() >= LEAST_DIGITS and len(key := _NOT_DIGIT.sub("", m[0])) >= LEAST_DIGITS and free(*m.span()):
                found.append((*m.span(), key))
    if mailboxes := {_key(0, text[s:e]) for kind, s, e in spans if kind == 0}:
        for m in _HANDLE.finditer(text):
            if (key := m[0].rstrip(".").lower()) in mailboxes and not key.isalpha() and free(*m.span()):
                found.append((m.start(), m.start() + len(key), key))
    return sorted(set(found))


@dataclass(frozen=True)
class FieldWeights:
    """Log-potentials. ``prior[d]`` holds the four kinds for mentions with d digits
    (0: a mailbox name, the last row: that many or more). No prior counts for less
    than ``least``, so that one link to a match outweighs it in every corpus."""

    prior: np.ndarray
    least: float = -1.5
    unseen: float = -5.0
    same: float = 9.0
    similar: float = 7.0
    next: float = 0.1
    rounds: int = 20


MOST_DIGITS = 20


def fit_field(docs: DataFrame) -> FieldWeights:
    """Learn how often matches of each digit count are of each kind, over all texts.

    Numbers that no pattern accepts say nothing here, as they may be of any kind or none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for part in bounded_slices(batch, "text"):
                for text in part.column("text").to_pylist():
                    seen.update((_digits(kind, text[s:e]), kind) for kind, s, e in pattern_spans(text or ""))
        rows = [(d, label, n) for (d, label), n in seen.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], ["digits", "label", "n"])

    table = np.ones((MOST_DIGITS + 1, len(KINDS)))
    counted = docs.select("text").mapInArrow(count, "digits long, label long, n long")
    for row in counted.groupBy("digits", "label").agg(F.sum("n").alias("n")).collect():
        table[row.digits, row.label] += row.n
    return FieldWeights(np.log(table / table.sum(1, keepdims=True)))


def _digits(kind: int, mention: str) -> int:
    return 0 if kind == 0 else min(len(_key(kind, mention)), MOST_DIGITS)


def _links(keys: list[str], kinds: list[int | None], weights: FieldWeights) -> list[tuple[int, int, float]]:
    """Neighbours in reading order; each open mention with one match of every kind
    that has its key, and one that is a longer or shorter form and ends alike."""
    links = [(i, i + 1, weights.next) for i in range(len(keys) - 1)]
    same: dict[str, dict[int, int]] = {key: {} for key in keys}
    similar: dict[str, dict[int, int]] = {key: {} for key in keys}
    forms: dict[str, list[str]] = {}
    for i, (key, kind) in enumerate(zip(keys, kinds)):
        if kind is not None:
            same[key].setdefault(kind, i)
    for key in filter(str.isdigit, same):
        forms.setdefault(key[-LEAST_DIGITS:], []).append(key)
    for alike in forms.values():
        shorter: list[str] = []
        for key in sorted(alike, key=lambda k: k[::-1]):
            while shorter and not key.endswith(shorter[-1]):
                shorter.pop()
            for short in reversed(shorter):
                similar[key] = same[short] | similar[key]
                similar[short] = same[key] | similar[short]
            shorter.append(key)
    for i, (key, kind) in enumerate(zip(keys, kinds)):
        if kind is None:
            links += [(j, i, weights.same) for j in same[key].values()]
            links += [(j, i, weights.similar) for other, j in similar[key].items() if other not in same[key]]
    return links


def settle(unary: np.ndarray, links: list[tuple[int, int, float]], rounds: int) -> np.ndarray:
    """Most likely label of every node after loopy sum-product message passing.

    A link adds its weight where both ends have the same label.
    """
    a, b, weight = (np.array(x) for x in zip(*links)) if links else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    source, target = np.concatenate([a, b]).astype(int), np.concatenate([b, a]).astype(int)
    strength = np.expm1(np.concatenate([weight, weight]))[:, None]
    reverse = np.roll(np.arange(len(source)), len(a))
    messages = np.zeros((len(source), unary.shape[1]))
    belief = unary.copy()
    for _ in range(rounds):
        held = belief[source] - messages[reverse]
        held = np.exp(held - held.max(1, keepdims=True))
        new = np.log(held * strength + held.sum(1, keepdims=True))
        messages = 0.5 * messages + 0.5 * (new - new.max(1, keepdims=True))
        belief = unary.copy()
        np.add.at(belief, target, messages)
    return belief.argmax(1)


def personal_spans(text: str, weights: FieldWeights) -> list[tuple[int, int, int, bool]]:
    """(kind, start, end, whether a pattern matched), by kind and start."""
    spans = pattern_spans(text)
    found = [(*s, True) for s in spans]
    mentions = open_mentions(text, spans) if spans else []
    if mentions:
        nodes = sorted([(s, e, _key(kind, text[s:e]), kind) for kind, s, e in spans] + [(*m, None) for m in mentions], key=lambda n: n[:2])
        unary = np.empty((len(nodes), len(KINDS) + 1))
        for i, (_, _, key, kind) in enumerate(nodes):
            if kind is None:
                prior = weights.prior[min(len(key), MOST_DIGITS) if key.isdigit() else 0]
                unary[i, 0] = 0
                unary[i, 1:] = np.maximum(prior, weights.least) + weights.unseen
            else:
                unary[i] = -50.0
                unary[i, kind + 1] = 0
        labels = settle(unary, _links([n[2] for n in nodes], [n[3] for n in nodes], weights), weights.rounds)
        found += [(int(label) - 1, s, e, False) for label, (s, e, _, kind) in zip(labels, nodes) if kind is None and label]
    return sorted(found)


def find_personal_data(docs: DataFrame, weights: FieldWeights) -> DataFrame:
    """Find e-mail, IP, card and phone mentions in every whole text.

    Returns one row per input row: doc_id and spans (kind, start and end in code
    points, end exclusive, and whether a pattern matched it), ordered by kind and
    start. Pattern matches always stay; a text without any gets no further spans.
    A null text counts as empty.
    """

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        spans = [
            [{"kind": KINDS[kind], "start": s, "end": e, "matched": m} for kind, s, e, m in personal_spans(text or "", weights)]
            for text in part.column("text").to_pylist()
        ]
        kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "matched": pa.bool_()}))
        return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return map_texts(docs.select("doc_id", "text"), work, "doc_id long, spans array<struct<kind: string, start: long, end: long, matched: boolean>>")
