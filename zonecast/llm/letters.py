"""Vectorised views of texts: code points, letters, scripts and hashed n-grams."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# First code points of script ranges; a range ends where the next one starts.
SCRIPT_STARTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"),
    (0x0B00, "Oriya"), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"),
    (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Myanmar"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x13A0, "Other"), (0x1780, "Khmer"),
    (0x1800, "Mongolian"), (0x18B0, "Other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "Other"),
    (0x3040, "Kana"), (0x3100, "Other"), (0x3400, "Han"), (0xA000, "Other"), (0xAC00, "Hangul"),
    (0xD800, "Other"), (0xF900, "Han"), (0xFB00, "Latin"), (0xFB13, "Other"), (0xFF21, "Latin"),
    (0xFF66, "Kana"), (0xFFA0, "Other"), (0x20000, "Han"), (0x323B0, "Other"),
]
SCRIPTS = sorted({name for _, name in SCRIPT_STARTS})
_MIX = np.uint32(0x9E3779B1)


@lru_cache(1)
def letter_table() -> np.ndarray:
    """For every code point: 0 if it isn't a letter, else 1 + its script."""
    points = 0x110000
    table = np.zeros(points, np.uint8)
    starts = [s for s, _ in SCRIPT_STARTS]
    for start, end, (_, name) in zip(starts, [*starts[1:], points], SCRIPT_STARTS):
        table[start:end] = 1 + SCRIPTS.index(name)
    table[~np.fromiter((chr(i).isalpha() for i in range(points)), bool, points)] = 0
    return table


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' code points, each text followed by a line break, and where each starts."""
    joined = "\n".join([*texts, ""])
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    return points, np.cumsum(sizes) - sizes


def combined(hashes: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Extend 32-bit n-gram hashes by one more code point each."""
    return (hashes ^ (hashes >> np.uint32(15)) ^ points) * _MIX


def bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The top ``bits`` bits of 32-bit hashes, as indexes."""
    return (hashes >> np.uint32(32 - bits)).astype(np.int32)
