"""Mix overlapping sources to target weights.

Documents are added up by the set of sources that they belong to. A min-cost
flow routes each set's words to the sources' quotas; taking a document once is
free and each repeat costs more than the last, so repeats are spread. Seeded
documents then fill what the flow assigns to each set.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.storage import written
from farebox.operators.joins import bounded_broadcast
from farebox.sources.tables import read_table

#: Documents of a set are first dealt by seeded hash into buckets of about ``TOGETHER`` documents, ``BUCKETS`` at most; only one bucket is then sorted.
BUCKETS, TOGETHER = 4096, 1000


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: dict[str | None, int], weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> dict[str | None, float]:
    """Words wanted from each source.

    Sources in code point order (null last) weigh ``weights`` in turn and share
    ``share`` times all words. None gets more than ``most`` times its own words;
    the excess is shared again by weight among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode("utf-8", "surrogatepass")))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, free, out = share * sum(sizes.values()), set(order), {}
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if unit * weight[s] > most * sizes[s]}
        out |= {s: most * sizes[s] if full else unit * weight[s] for s in full or free}
        left -= sum(out[s] for s in full)
        free -= full or free
    return out


def route(supply: Sequence[int], members: Sequence[Sequence[int]], quota: Sequence[int], repeats: int = 2) -> list[int]:
    """Words that each set of documents gives in the cheapest flow that fills the quotas as far as possible.

    Set ``i`` holds ``supply[i]`` words, open to the quotas ``members[i]``. Its
    ``k``-th pass costs ``k``, for ``k`` from 0 to ``repeats - 1``. The flow grows along
    shortest paths, which reroute earlier words where that is cheaper.
    """
    n, m = len(supply), len(quota)
    start, end = n + m, n + m + 1
    edges: list[list[int]] = []  # to, capacity, cost; an edge's reverse is its neighbour
    out: list[list[int]] = [[] for _ in range(n + m + 2)]

    def link(a: int, b: int, capacity: int, cost: int) -> None:
        for x, y, room, price in ((a, b, capacity, cost), (b, a, 0, -cost)):
            out[x].append(len(edges))
            edges.append([y, room, price])

    for i, words in enumerate(supply):
        for k in range(repeats):
            link(start, i, words, k)
        for j in set(members[i]):
            link(i, n + j, repeats * words, 0)
    for j, words in enumerate(quota):
        link(n + j, end, words, 0)
    potential = [0] * len(out)
    while True:
        distance, before = [float("inf")] * len(out), [-1] * len(out)
        distance[start] = 0
        heap = [(0, start)]
        while heap:
            d, node = heapq.heappop(heap)
            if d > distance[node]:
                continue
            for e in out[node]:
                to, room, price = edges[e]
                if room and d + price + potential[node] - potential[to] < distance[to]:
                    distance[to], before[to] = d + price + potential[node] - potential[to], e
                    heapq.heappush(heap, (distance[to], to))
        if before[end] < 0:
            return [sum(edges[e ^ 1][1] for e in out[start] if edges[e][0] == i) for i in range(n)]
        potential = [p + d if d < float("inf") else p for p, d in zip(potential, distance)]
        path, node = [], end
        while node != start:
            path.append(before[node])
            node = edges[before[node] ^ 1][0]
        moved = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= moved
            edges[e ^ 1][1] += moved


def select_documents(docs: DataFrame, flow: DataFrame, seed: int) -> DataFrame:
    """Add ``taken`` to ``docs`` (``id``, ``members``, ``size``) so that each set of members gives about ``flow`` words.

    All documents of a set are taken as often as its flow allows; documents in
    seeded order are taken once more until the rest is filled, and one of a fitting size
    closes the gap. Sums per hash bucket find the bucket where the order
    ends, so only that bucket is sorted.
    """
    docs = docs.join(bounded_broadcast(flow), F.col("members").eqNullSafe(F.col("set"))).withColumn("order", F.xxhash64(F.lit(seed), "id", "size"))
    docs = docs.withColumn("bucket", F.pmod("order", F.col("buckets")))
    before = Window.partitionBy("members").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = docs.groupBy("members", "bucket").agg(F.sum("size").alias("words"), F.first("rest").alias("rest")).select(
        F.col("members").alias("of"), F.col("bucket").alias("in"), "words",
        (F.col("rest") - F.coalesce(F.sum("words").over(before), F.lit(0))).alias("room"),
    )
    docs = docs.join(bounded_broadcast(sums), F.col("members").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in")))
    docs = docs.select("id", "members", "size", "order", "passes", "words", "room")
    whole, last = docs.filter("words <= room OR room <= 0"), docs.filter("words > room AND room > 0")
    seeded = Window.partitionBy("members").orderBy("order", "id")
    last = last.withColumn("sum", F.sum("size").over(seeded)).withColumn("fits", F.col("sum") <= F.col("room"))
    everyone = Window.partitionBy("members")
    last = last.withColumn("gap", F.col("room") - F.coalesce(F.max(F.when(F.col("fits"), F.col("sum"))).over(everyone), F.lit(0)))
    close = F.when(~F.col("fits") & (F.abs(F.col("gap") - F.col("size")) < F.col("gap")), F.struct(F.abs(F.col("gap") - F.col("size")), "order", "id"))
    last = last.withColumn("close", close).withColumn("more", F.col("fits") | F.coalesce(F.col("close") == F.min("close").over(everyone), F.lit(False)))
    columns = "id", "members", "size", "passes"
    both = whole.select(*columns, (F.col("room") > 0).alias("more")).unionAll(last.select(*columns, "more"))
    return both.select("id", "members", "size", (F.col("size") * (F.col("passes") + F.col("more").cast("long"))).alias("taken"))


def mix(docs: DataFrame, wanted: Callable[[dict[str | None, int]], dict[str | None, float]] = targets, repeats: int = 2, seed: int = 11) -> DataFrame:
    """Decide how many words of each document a mix takes.

    ``docs`` has ``id``, ``members`` (array of the sources that a document belongs
    to; a null element is a source of its own) and ``size``. ``wanted`` maps the
    words of each source to its target. Returns ``id``, ``members``, ``size`` and
    ``taken``, a multiple of ``size`` of at most ``repeats`` times. ``docs`` is read once,
    since its sizes mostly come from whole texts; the rest works on a table of ids and sizes.
    The driver holds one row for each set of sources. An empty table gives no rows, and rows of equal id and
    size are taken alike.
    """
    spark = docs.sparkSession
    docs = written(docs.select("id", F.array_sort("members").alias("members"), "size"))
    sets = [(row.members, row.words, row.n) for row in docs.groupBy("members").agg(F.sum("size").alias("words"), F.count("*").alias("n")).collect()]
    sizes: dict[str | None, int] = {}
    for members, words, _ in sets:
        for source in {*members}:
            sizes[source] = sizes.get(source, 0) + words
    quota = wanted(sizes)
    place = {source: i for i, source in enumerate(quota)}
    given = route([w for _, w, _ in sets], [[place[s] for s in m] for m, _, _ in sets], [round(q) for q in quota.values()], repeats)
    rows = [(m, g // w if w else 0, g % w if w else 0, min(BUCKETS, 1 + n // TOGETHER)) for (m, w, n), g in zip(sets, given)]
    return select_documents(docs, spark.createDataFrame(rows, "set array<string>, passes long, rest long, buckets long"), seed)


def mixing_report(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all documents takes of each, with its source's size and target."""
    goals: list[tuple[str | None, int, float]] = []

    def wanted(sizes: dict[str | None, int]) -> dict[str | None, float]:
        found = targets(sizes)
        goals.extend((source, sizes[source], target) for source, target in found.items())
        return found

    docs = read_table(spark, root, "documents").select(F.col("doc_id").alias("id"), F.array("source").alias("members"), word_count(F.col("text")).alias("size"))
    mixed = mix(docs, wanted).withColumn("source", F.col("members")[0])
    sources = bounded_broadcast(spark.createDataFrame(goals, "name string, source_size long, target double"))
    return mixed.join(sources, F.col("source").eqNullSafe(F.col("name"))).select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")
