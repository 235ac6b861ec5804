"""Fingerprints that compare documents of very different length.

A fingerprint keeps every word-shingle hash below a fixed share of the hash
range, so its size follows the document's. Fingerprints of parts merge
into that of the whole, and the share of common hashes estimates how much of one document
the other contains. The smallest hash always stays, so no fingerprint is
empty. All expressions are built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS, SHARE = 5, 1 / 8


def fingerprint(text: Column, words: int = WORDS, share: float = SHARE) -> Column:
    """Sorted 32-bit hashes of the text's shingles that lie in the lowest ``share`` of the range.

    A text of fewer than ``words`` words is one shingle; null counts as empty. Equal texts have equal fingerprints.
    """
    split = F.split(F.translate(F.coalesce(text, F.lit("")), "\n\t", "  "), " ")
    limit = int(-(2**31) + share * 2**32)
    last = F.greatest(F.size(split) - words + 1, F.lit(1))
    hashes = F.transform(F.array(split), lambda own: F.transform(F.sequence(F.lit(1), last), lambda i: F.hash(F.slice(own, i, words))))[0]
    kept = F.transform(F.array(hashes), lambda own: F.array_union(F.array(F.array_min(own)), F.filter(own, lambda h: h < limit)))[0]
    return F.array_sort(kept)


def merged(a: Column, b: Column, share: float = SHARE) -> Column:
    """Fingerprint of two parts together; shingles across their border are missing."""
    limit = int(-(2**31) + share * 2**32)
    both = F.array_union(a, b)
    return F.array_sort(F.filter(both, lambda h: (h < limit) | (h == F.array_min(both))))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two documents, from 0 to 1."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first document's shingles that the second holds, from 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.size(a)


def as_text(hashes: Column) -> Column:
    """A fingerprint as one string."""
    return F.array_join(hashes.cast("array<string>"), " ")
