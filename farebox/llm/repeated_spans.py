"""Cut passages that have already occurred earlier in the corpus, with a sparse suffix array.

A string of ``SPAN`` bytes repeats exactly if the suffixes that begin with it are
neighbours in a sorted suffix array. Sorting all suffixes of a large corpus is
too much, so each string is looked up under its anchor: the ``LEAD`` bytes in it
with the smallest hash, which are the same wherever the string occurs. Only
anchors that occur more than once keep their suffixes. These are range-partitioned
by their leading bytes with sampled splitters and sorted locally by multikey
quicksort. All suffixes of one lead fall in one range, so no match crosses a border.

A lead that very many runs share, such as a common line between different texts, would
make one range too large. Its runs are ordered by all their bytes instead. Of equal runs
the first stays, and its strings are dealt out once more, each by its whole SPAN bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.hashing import prefix_hashes, slices, span_hashes
from farebox.sources.tables import read_table

SPAN, LEAD = 100, 32
#: Bytes of text in which repeats are found before anything is shuffled, and suffixes that are sorted at a time.
TOGETHER, SORTED = 2 << 20, 200_000
#: Runs of one lead above which they are ordered by all their bytes.
COMMON = 10_000
RUNS = "lead long, doc_id long, start int, size int, at int"
SUFFIXES = "lead binary, doc_id long, start int, size int, at int, part binary"
SPANS = "doc_id long, start int, size int"
STRINGS = f"{SPANS}, string binary"


def anchors(prefix: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``n`` strings of SPAN bytes, the smallest hash of LEAD bytes in it and where it first stands."""
    at = np.arange(len(prefix) - LEAD)
    low, width, reach = span_hashes(prefix, at, at + LEAD), 1, SPAN - LEAD + 1

    def meet(shift: int) -> tuple[np.ndarray, np.ndarray]:
        left = low[:-shift] <= low[shift:]
        return np.where(left, low[:-shift], low[shift:]), np.where(left, at[:-shift], at[shift:])

    while 2 * width <= reach:
        low, at = meet(width)
        width *= 2
    if width < reach:
        low, at = meet(reach - width)
    return low[:n], at[:n]


def find_runs(docs: DataFrame) -> DataFrame:
    """Runs of strings that share an anchor (``at`` is its offset in the run), and runs (``at`` is -1) known to repeat already."""

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame = frame.drop_duplicates("doc_id").sort_values("doc_id")
            ids = frame["doc_id"].to_numpy(dtype=np.int64)
            for first, texts in slices(frame["text"], TOGETHER):
                begins = np.cumsum([0, *map(len, texts)])
                if begins[-1] < SPAN:
                    continue
                counts = np.maximum(np.diff(begins) - SPAN + 1, 0)
                doc = np.repeat(np.arange(len(texts)), counts)
                start = np.arange(counts.sum()) + np.repeat(begins[:-1] - np.cumsum(counts) + counts, counts)
                prefix = prefix_hashes(np.frombuffer(b"".join(texts), dtype=np.uint8))
                value = span_hashes(prefix, start, start + SPAN)
                order = np.argsort(value)
                value = value[order]
                heads = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]])[: len(value)])
                again = np.ones(len(start), dtype=bool)
                if len(heads):
                    again[np.minimum.reduceat(order, heads)] = False
                low, at = (x[start] for x in anchors(prefix, begins[-1] - SPAN + 1))
                at = np.where(again, -1, at)
                new = np.concatenate([[True], (at[1:] != at[:-1]) | (start[1:] != start[:-1] + 1) | (doc[1:] != doc[:-1])])[: len(start)]
                runs = np.flatnonzero(new)
                size = np.diff([*runs, len(start)])
                yield pd.DataFrame({
                    "lead": low[runs].view(np.int64), "doc_id": ids[first + doc[runs]], "start": start[runs] - begins[doc[runs]],
                    "size": size, "at": np.where(at[runs] < 0, -1, at[runs] - start[runs]),
                })

    return docs.mapInPandas(find, RUNS)


def cut_suffixes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of each run in ``runs``, with the lead that its suffixes are ordered by; for a common lead (``at`` below -1) that is all of them."""
    names = [column.split()[0] for column in SUFFIXES.split(", ")]
    for frame in frames:
        for first, texts in slices(frame["text"], TOGETHER):
            rows = []
            for doc_id, text, runs in zip(frame["doc_id"].iloc[first:], texts, frame["runs"].iloc[first:]):
                known = np.array([(run["start"], run["size"]) for run in runs if run["at"] == -1], dtype="<i4")
                if len(known):  # one row for all runs that need no partner; its lead only spreads such rows over the tasks
                    rows.append((hashlib.md5(b"%d" % doc_id).digest(), doc_id, 0, 0, -1, known.tobytes()))
                for start, size, at in ((run["start"], run["size"], run["at"]) for run in runs if run["at"] != -1):
                    part = text[start : start + size + SPAN - 1]
                    rows.append((part, doc_id, start, size, at, b"") if at < 0 else (part[at : at + LEAD], doc_id, start, size, at, part))
            yield pd.DataFrame(rows, columns=names)


def multikey_sort(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows of ``words``, and whether each row in that order equals the one before.

    Multikey quicksort, all parts of a column at once: rows are sorted by one column and only those that tie go on to the next.
    """
    order = np.argsort(words[:, 0], kind="stable")
    same = np.concatenate([[False], words[order[1:], 0] == words[order[:-1], 0]])[: len(order)]
    for column in range(1, words.shape[1]):
        tied = np.flatnonzero(same | np.concatenate([same[1:], [False]]))
        if not len(tied):
            break
        part, rows = np.cumsum(~same)[tied], order[tied]
        rows = rows[np.lexsort((rows, words[rows, column], part))]
        order[tied] = rows
        equal = words[rows[1:], column] == words[rows[:-1], column]
        same[tied[1:]] &= equal
    return order, same


def match(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Repeats among suffixes in ascending order of lead, document and start; groups of one lead are complete."""
    twins = frame.groupby(["lead", "at", "part"], sort=False)[["doc_id", "start"]].transform("first")
    later = (twins["doc_id"] != frame["doc_id"]) | (twins["start"] != frame["start"])
    yield frame.loc[later, ["doc_id", "start", "size"]]
    single = frame[~later].drop_duplicates(["lead", "doc_id", "start"])
    single = single[single.duplicated("lead", keep=False)]
    ends = np.cumsum(single["size"].to_numpy(dtype=np.int64))
    leads = pd.factorize(single["lead"])[0]
    cut = 0
    while cut < len(single):  # whole groups of about SORTED suffixes
        stop = np.searchsorted(ends, (ends[cut - 1] if cut else 0) + SORTED, "right")
        stop = max(np.searchsorted(leads, leads[min(stop, len(leads) - 1)], "left"), np.searchsorted(leads, leads[cut], "right")) if stop < len(single) else len(single)
        rows = single.iloc[cut:stop]
        cut = stop
        size = rows["size"].to_numpy(dtype=np.int64)
        data = np.frombuffer(b"".join(rows["part"]), dtype=np.uint8)
        offset = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        begins = np.cumsum(size + SPAN - 1) - size - SPAN + 1
        suffixes = np.lib.stride_tricks.sliding_window_view(data, SPAN)[np.repeat(begins, size) + offset]
        words = np.pad(suffixes, ((0, 0), (0, -SPAN % 8))).view(">u8").astype(np.uint64)
        order, same = multikey_sort(words)
        again = order[same]  # ties are in order of position, so all but the first occur earlier
        row = np.repeat(np.arange(len(rows)), size)[again]
        yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[row], "start": rows["start"].to_numpy()[row] + offset[again], "size": 1})


def equal_to_last(values: pd.Series, last: bytes | None) -> np.ndarray:
    """Whether each of the sorted ``values`` equals the one before; ``last`` stands before the first."""
    return (values == values.shift(fill_value=last)).to_numpy(dtype=bool)


def match_common(runs: pd.DataFrame, last: bytes | None) -> Iterator[pd.DataFrame]:
    """Runs of common leads that equal the one before are repeats; the strings of all others have yet to be compared."""
    again = equal_to_last(runs["lead"], last)
    yield joined(runs[again])
    new = runs[~again]
    for first in range(0, len(new), 1000):
        rows = [(doc, start + i, 1, part[i : i + SPAN]) for part, doc, start, size in new[["lead", "doc_id", "start", "size"]].iloc[first : first + 1000].itertuples(index=False) for i in range(size)]
        yield pd.DataFrame(rows, columns=["doc_id", "start", "size", "string"])


def match_strings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of equal strings in sorted order all but the first; rows without a string are repeats already."""
    last = None
    for frame in frames:
        known = frame["string"].isna()
        yield frame.loc[known, ["doc_id", "start", "size"]]
        frame = frame[~known]
        if len(frame):
            yield joined(frame[equal_to_last(frame["string"], last)]).drop(columns="string")
            last = frame["string"].iloc[-1]


def match_sorted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeats in one sorted range. Of a group that goes on in the next batch, only different suffixes are kept."""
    held = last_run = None
    for frame in frames:
        common = frame[frame["at"] < -1]
        if len(common):
            yield from match_common(common, last_run)
            last_run = common["lead"].iloc[-1]
            frame = frame[frame["at"] >= -1]
        known = frame["at"] < 0
        runs = np.frombuffer(b"".join(frame.loc[known, "part"]), dtype="<i4").reshape(-1, 2)
        yield pd.DataFrame({"doc_id": np.repeat(frame.loc[known, "doc_id"].to_numpy(), frame.loc[known, "part"].str.len() // 8), "start": runs[:, 0], "size": runs[:, 1], "string": None})
        frame = frame[~known]
        if not len(frame):
            continue
        frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
        last = frame["lead"] == frame["lead"].iloc[-1]
        held = frame[last]
        for found in match(frame[~last]):
            yield joined(found)
        if len(held) > 10_000:
            for found in match(held):
                yield joined(found)
            held = held.drop_duplicates(["at", "part"])
    if held is not None:
        for found in match(held):
            yield joined(found)


def joined(spans: pd.DataFrame) -> pd.DataFrame:
    """Neighbouring strings of a document as one run."""
    spans = spans.sort_values(["doc_id", "start"])
    doc, start, size = (spans[c].to_numpy(dtype=np.int64) for c in ("doc_id", "start", "size"))
    new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + size[:-1])])[: len(spans)]
    at = np.flatnonzero(new)
    total = np.add.reduceat(size, at) if len(at) else size
    return pd.DataFrame({"doc_id": doc[at], "start": start[at], "size": total, "string": None})


def texts_by_id(docs: DataFrame) -> DataFrame:
    """``doc_id`` as a 64-bit integer and ``text``; without a cast where none is needed, which lets Spark reuse a shuffle of them."""
    return docs.select(F.col("doc_id") if dict(docs.dtypes)["doc_id"] == "bigint" else F.col("doc_id").cast("long").alias("doc_id"), "text")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``size`` of runs of strings that occur earlier: in a smaller id, or earlier in the same text."""
    docs = texts_by_id(docs).filter("doc_id IS NOT NULL")
    runs = find_runs(docs).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("lead"))).filter("n > 1 OR at < 0")
    runs = runs.withColumn("at", F.when((F.col("n") > COMMON) & (F.col("at") >= 0), -2 - F.col("at")).otherwise(F.col("at")))
    runs = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size", "at")).alias("runs"))
    suffixes = docs.join(runs, "doc_id").select("doc_id", "text", "runs").mapInPandas(cut_suffixes, SUFFIXES)
    found = suffixes.repartitionByRange("lead").sortWithinPartitions("lead", "doc_id", "start").mapInPandas(match_sorted, STRINGS)
    found = found.repartition(F.coalesce("string", F.col("doc_id").cast("string").cast("binary")))
    return found.sortWithinPartitions("string", "doc_id", "start").mapInPandas(match_strings, SPANS)


def remove_spans(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text without the bytes that its ``spans`` cover."""
    for frame in frames:
        for first, texts in slices(frame["text"], TOGETHER):
            rows = []
            for text, spans in zip(texts, frame["spans"].iloc[first:]):
                kept, end, removed, runs = [], 0, 0, 0
                for start, stop in sorted((s["start"], s["start"] + s["size"] + SPAN - 1) for s in (spans if spans is not None else ())):
                    runs += start > end or not runs
                    if start > end:
                        kept.append(text[end:start])
                    removed += max(0, stop - max(start, end))
                    end = max(end, stop)
                rows.append((b"".join([*kept, text[end:]]), len(text), removed, runs))
            part = pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])
            yield part.assign(doc_id=frame["doc_id"].iloc[first : first + len(texts)].astype("Int64").to_numpy())


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each text of ``docs`` (``doc_id``, ``text``) without the bytes of strings of SPAN bytes that occur earlier.

    Returns ``doc_id``, ``kept`` (the bytes that stay), ``n_bytes``, ``n_removed`` and ``n_spans``
    (runs removed). Strings are judged on the texts as given and don't cross from one to
    the next. Rows that share an id count as one text and should be equal. Rows
    without an id stay whole and are no one's earlier text. Null texts are empty.
    """
    docs = texts_by_id(docs)
    known = docs.filter("doc_id IS NOT NULL")  # the same rows as for finding the spans, so that Spark shuffles the texts once
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    marked = known.join(spans, "doc_id", "left").select("doc_id", "text", "spans")
    marked = marked.unionAll(docs.filter("doc_id IS NULL").select("doc_id", "text", F.lit(None).cast(marked.schema["spans"].dataType)))
    return marked.mapInPandas(remove_spans, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def repeated_span_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how much of it repeats earlier text, and the SHA-256 of what stays."""
    kept = remove_repeats(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
