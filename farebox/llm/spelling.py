"""Group spelling variants: words one edit apart, each led to a much more frequent form.

Letters are hashed to a few symbols, which shrinks the vocabulary to far fewer
reduced words. Two words one edit apart have reduced words that are equal or one
edit apart as well, so the full one-edit neighbourhood of each reduced word is
joined to the reduced vocabulary. The words behind the pairs are then compared
letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.hashing import BASE, powers
from farebox.llm.storage import cut, written

#: Words consist of A-Z, a-z and U+00C0 to U+00FF; these are their UTF-8 bytes with A-Z in lower case.
RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
LETTERS = [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]
#: Symbols of the reduced alphabet, distinct words counted before they are passed on, and bytes of text split at a time.
SYMBOLS, HELD, PART = 5, 300_000, 1 << 20


def parts(data: bytes) -> Iterator[bytes]:
    """A long text in parts of about ``PART`` bytes, cut at spaces."""
    start = 0
    while len(data) - start > PART:
        end = data.find(b" ", start + PART)
        if end < 0:
            break
        yield data[start:end]
        start = end
    yield data[start:] if start else data


def count_words(docs: DataFrame, min_chars: int, min_count: int) -> DataFrame:
    """``word`` and ``n`` of all words of at least ``min_chars`` letters that occur ``min_count`` times or more in ``docs``."""

    def flushed(counts: Counter[bytes]) -> pd.DataFrame:
        words = [(word.decode(), n) for word, n in counts.items() if len(word) >= min_chars]
        counts.clear()
        return pd.DataFrame([w for w in words if len(w[0]) >= min_chars], columns=["word", "n"])

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for frame in frames:
            for text in frame["text"].dropna():
                for part in parts(text.encode("utf-8", "surrogatepass").lower()):
                    counts.update(RUN.findall(part))
                    if len(counts) > HELD:
                        yield flushed(counts)
        yield flushed(counts)

    found = docs.select("text").mapInPandas(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def reduced(word: Column) -> Column:
    """The word with each letter replaced by its symbol, a digit."""
    symbols = "".join(str((letter * 2654435761 >> 7) % SYMBOLS) for letter in LETTERS)
    return F.translate(word, "".join(map(chr, LETTERS)), symbols)


def neighbour_codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all strings at most one edit from reduced words of one length (rows), and the words' own codes.

    A code is a polynomial over the symbols modulo 2**64. Each string has one column where it
    is made by one edit only: of equal neighbouring symbols just the first
    is deleted or preceded by another copy; other places hold the word's own code.
    """
    size = len(words[0])
    symbols = np.frombuffer("".join(words).encode(), dtype=np.uint8).reshape(-1, size).astype(np.uint64) - np.uint64(47)
    power = powers(BASE, size + 1)
    before = np.zeros((len(words), size + 1), dtype=np.uint64)
    np.cumsum(symbols * power[:size], axis=1, dtype=np.uint64, out=before[:, 1:])
    own = before[:, -1:]
    after = own - before  # of the symbols from each place on
    blank = np.pad(symbols, ((0, 0), (1, 1)))
    inverse = np.uint64(pow(BASE, -1, 1 << 64))
    found = [own, np.where(symbols != blank[:, :size], before[:, :-1] + after[:, 1:] * inverse, own)]
    for symbol in np.arange(1, SYMBOLS + 1, dtype=np.uint64):
        found.append(before[:, :-1] + symbol * power[:size] + after[:, 1:])  # equals the word's own code where nothing changes
        found.append(np.where(blank[:, 1:] != symbol, before + symbol * power + after * np.uint64(BASE), own))
    return np.concatenate(found, axis=1), own[:, 0]


def neighbourhoods(short: DataFrame) -> DataFrame:
    """``near`` (code of a string at most one edit away) and ``code`` of every reduced word in column ``short``."""

    def expand(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, group in frame.groupby(frame["short"].str.len())["short"]:
                for i in range(0, len(group), 5000):
                    near, own = neighbour_codes(group.iloc[i : i + 5000].tolist())
                    other = near != own[:, None]
                    other[:, 0] = True
                    code = np.repeat(own, other.sum(1))
                    yield pd.DataFrame({"near": near[other].view(np.int64), "code": code.view(np.int64)})

    return short.mapInPandas(expand, "near long, code long")


def reduced_codes(short: DataFrame) -> DataFrame:
    """``short`` and its ``code``, as in :func:`neighbourhoods`."""

    def code(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, group in frame.groupby(frame["short"].str.len())["short"]:
                yield pd.DataFrame({"short": group, "code": neighbour_codes(group.tolist())[1].view(np.int64)})

    return short.mapInPandas(code, "short string, code long")


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``other`` and ``other_n`` for each word of ``words`` and each other word exactly one edit away."""
    short = words.select(reduced(F.col("word")).alias("short")).distinct()
    codes = written(reduced_codes(short))
    coded = written(words.withColumn("short", reduced(F.col("word"))).join(codes, "short").select("word", "n", "code"))
    spread = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few bytes here become many rows
    links = neighbourhoods(codes.select("short").repartition(spread)).join(codes.select(F.col("code").alias("near")), "near")
    others = coded.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("code").alias("near"))
    pairs = coded.join(links, "code").join(others, "near")
    return pairs.filter(F.levenshtein("word", "other", 1) == 1).select("word", "n", "other", "other_n")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for each row of ``forms`` (``word``, ``form``): the end of the chain of forms.

    Every round doubles the reach of a word, so there are about as many rounds as
    the logarithm of the longest chain. Forms must not lead back to a word.
    """
    state = cut(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = state.select(F.col("word").alias("root"), F.col("root").alias("further"))
        state = cut(state.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if state.filter("moved").isEmpty():
            return state.select("word", "root")
        state = state.drop("moved")


def spelling_variants(docs: DataFrame, min_chars: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """The vocabulary of ``docs`` (column ``text``) with each word's more frequent form.

    Returns ``word``, ``form`` (of the words one edit away the one with the largest
    count, ties to the smallest in code-point order, if it occurs at least
    ``times`` as often; else null), ``root`` (the last of the forms that follow on
    each other, or the word itself), ``n`` (occurrences), ``n_near`` (words
    one edit away) and ``form_n``. Words are runs of letters up to U+00FF with A-Z in lower case;
    those with fewer than ``min_chars`` letters or ``min_count`` occurrences
    are left out. Repeated rows count each. Null and empty texts hold no words.
    """
    words = written(count_words(docs, min_chars, min_count))
    best = (
        near_words(words).groupBy("word", "n")
        .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
        .select("word", "n_near", F.when(-F.col("best.less") >= times * F.col("n"), F.col("best")).alias("best"))
    )
    best = written(best.select("word", "n_near", F.col("best.other").alias("form"), (-F.col("best.less")).alias("form_n")))
    roots = follow_forms(best.filter("form IS NOT NULL"))
    return words.join(best, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )
