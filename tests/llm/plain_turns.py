"""The repair of one conversation by trying every string of edits."""

import hashlib
import re

SOUND = re.compile(r"(s?(ua)+)?\Z")
BEGINNING = re.compile(r"s?(ua)*u?\Z")


def fault_of(role, text, seen):
    words = text.rstrip(" \t\n\x0b\x0c\r")
    if not words:
        return 1
    if (role, text) in seen:
        return 2
    return 0 if words[-1] in ".!?" else 3


def initials(messages):
    return "".join(role[:1] or "-" for role, _ in messages)


def cheapest_edits(messages):
    """(cost, letters, repaired messages) for (role, text, fault) messages."""
    best = None
    ways = [(0, "", [])]
    for i in range(len(messages) + 1):
        longer = ways
        for _ in range(2):  # two messages inserted in a row are enough: more come in pairs that change nothing
            longer = [(c + 5, e + "I", [*m, (r, "")]) for c, e, m in longer for r in ("user", "assistant")]
            ways = ways + longer
        # Nothing needs to cost more than deleting everything, and a wrong beginning stays wrong.
        ways = [w for w in ways if w[0] <= 2 * len(messages) and BEGINNING.match(initials(w[2]))]
        if i == len(messages):
            break
        role, text, fault = messages[i]
        step = []
        for c, e, m in ways:
            step.append((c + 2, e + "D", m))
            if fault in (0, 3):
                more = 5 * (fault == 3)
                step.append((c + more, e + "K", [*m, (role, text)]))
                step += [(c + 1 + more, e + "R", [*m, (r, text)]) for r in ("user", "assistant")]
        ways = step
    for cost, edits, kept in ways:
        if SOUND.match(initials(kept)) and (best is None or (cost, edits) < best[:2]):
            best = cost, edits, kept
    return best


def audit(rows):
    """What is wrong with (turn, role, text) rows, in their order, and their repair."""
    turns = {t for t, _, _ in rows if t is not None}
    seen, messages = set(), []
    for _, role, text in rows:
        messages.append((role, text, fault_of(role, text, seen)))
        seen.add((role, text))
    cost, edits, kept = cheapest_edits(messages)
    first = [r[:1] for _, r, _ in rows]
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0, *[sum(f == i for *_, f in messages) for i in (1, 2, 3)],
        sum(a + b not in ("su", "ua", "au") for a, b in zip(first, first[1:])), cost, edits,
        hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest(),
    )
