"""Nearest neighbours by cosine: balanced posting lists, found through a graph of their centroids."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edupulse.llm.tables import runs, saved

#: Vectors that the lists are fitted to, at most; vectors a list should hold; lists, at most.
SAMPLE, PER_LIST, MOST_LISTS = 20_000, 100, 4096
#: Neighbours of a centroid in the graph, centroids that a search keeps in sight, and those it leaves from at a time.
LINKS, IN_SIGHT, STRIDE = 24, 64, 4
#: Scores that agree in so many digits are ties.
DIGITS = 14
#: Vectors or queries of one list that meet in a task.
PART = 1 << 14


class Lists(NamedTuple):
    """Unit centroids and, for each, its nearest others."""

    centroids: np.ndarray
    links: np.ndarray


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def fit_lists(sample: np.ndarray, lists: int, seed: int = 3) -> Lists:
    """Halve the sample again and again, each time between two means and into equal parts, until there are `lists`."""
    rng = np.random.default_rng(seed)
    parts = [unit(sample)]
    while len(parts) < lists and len(parts[0]) > 1:
        halves = []
        for x in parts:
            if len(x) < 2:
                halves.append(x)
                continue
            a, b = x[rng.choice(len(x), 2, replace=False)]
            for _ in range(6):
                order = np.argsort(x @ (a - b), kind="stable")
                a, b = x[order[len(x) // 2 :]].mean(0), x[order[: len(x) // 2]].mean(0)
            halves += [x[order[len(x) // 2 :]], x[order[: len(x) // 2]]]
        parts = halves
    means = np.array([m if np.linalg.norm(m := x.mean(0)) > 1e-9 else x[0] for x in parts])
    centroids = unit(means)
    near = np.array([np.argsort(-(centroids @ c), kind="stable")[: LINKS + 1] for c in centroids])
    far = rng.integers(0, len(centroids), (len(centroids), 4))  # a few long ways, so that no corner is cut off
    return Lists(centroids, np.hstack([near, far]))


def nearest_lists(lists: Lists, x: np.ndarray, in_sight: int = IN_SIGHT) -> tuple[np.ndarray, np.ndarray]:
    """Centroids near each unit vector and their distances, nearest first, by best-first search of the graph for all rows at once."""
    count, rows = len(lists.centroids), np.arange(len(x))[:, None]
    if count <= in_sight:
        distance = np.sqrt(np.maximum(2 - 2 * x @ lists.centroids.T, 0))
        order = np.argsort(distance, 1, kind="stable")
        return order, distance[rows, order]
    start = np.linspace(0, count - 1, in_sight).astype(np.int64)
    seen = np.zeros((len(x), count), bool)
    seen[:, start] = True
    node = np.tile(start, (len(x), 1))
    distance = 2 - 2 * x @ lists.centroids[start].T
    done = np.zeros(node.shape, bool)
    while not done.all():
        nearest = np.argpartition(np.where(done, np.inf, distance), STRIDE, 1)[:, :STRIDE]
        fresh = lists.links[node[rows, nearest]].reshape(len(x), -1)
        done[rows, nearest] = True
        known = seen[rows, fresh]
        seen[rows, fresh] = True
        ways = np.where(known, np.inf, 2 - 2 * np.einsum("ij,ikj->ik", x, lists.centroids[fresh]))
        # a link may occur twice in a row: the second is dropped
        order = np.argsort(fresh, 1, kind="stable")
        ways[rows, order[:, 1:]] = np.where(fresh[rows, order[:, 1:]] == fresh[rows, order[:, :-1]], np.inf, ways[rows, order[:, 1:]])
        node, distance, done = np.hstack([node, fresh]), np.hstack([distance, ways]), np.hstack([done, np.isinf(ways)])
        keep = np.argsort(distance, 1, kind="stable")[:, :in_sight]
        node, distance, done = node[rows, keep], distance[rows, keep], done[rows, keep]
        done |= np.isinf(distance)
    return node, np.sqrt(np.maximum(distance, 0))


def _assign(lists: Lists, ratio: float, most: int, sizes: np.ndarray | None = None, least: int = 0):
    """A function that gives each vector a row for each list whose centroid is at most `ratio` times as far as the nearest.

    With `sizes`, nearer lists are added until they hold `least` vectors, whatever their distance.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                part = batch.slice(begin, 1000)
                node, distance = nearest_lists(lists, unit(matrix(part.column("vector"))), max(most, 3 * STRIDE) if sizes is None else IN_SIGHT)
                chosen = (distance <= ratio * distance[:, :1] + 1e-12) & (np.arange(node.shape[1]) < most)
                if sizes is not None:
                    held = np.cumsum(sizes[node], 1)
                    chosen |= held - sizes[node] < least
                row, column = np.nonzero(chosen)
                yield pa.RecordBatch.from_arrays([*(part.column(c).take(pa.array(row)) for c in ("id", "vector")), pa.array(node[row, column].astype(np.int32))], ["id", "vector", "list"])

    return run


def _score(k: int):
    """A function that compares the queries of each task with its vectors: (query, id, score), the `k` best of each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, "task"):
            query = group.column("is_query").to_numpy()
            if query.all() or not query.any():
                continue
            ids, x = group.column("id").to_numpy(), matrix(group.column("vector"))
            norm = np.linalg.norm(x, axis=1)
            q, v = np.flatnonzero(query), np.flatnonzero(~query)
            for begin in range(0, len(q), 256):
                some = q[begin : begin + 256]
                rough = (x[some] @ x[v].T) / norm[v]
                # all that are as near as the last one needed, give or take a rounding error, as ties go by id
                least = np.partition(rough, -min(k, len(v)), 1)[:, -min(k, len(v))] - 1e-12 * norm[some]
                row, column = np.nonzero(rough >= least[:, None])
                a, b = some[row], v[column]
                score = np.einsum("ij,ij->i", x[a], x[b]) / (norm[a] * norm[b])
                order = np.lexsort((ids[b], -np.round(score, DIGITS), row))
                nth = np.arange(len(row)) - np.searchsorted(row, row)
                a, b, score = (c[order][nth < k] for c in (a, b, score))
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b]), pa.array(score)], ["query", "id", "score"])

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding", copies: float = 1.15, probes: float = 1.4, most_copies: int = 8, most_probes: int = IN_SIGHT) -> DataFrame:
    """The `k` nearest of `vectors` to each of `queries` by cosine: (query_id, rank, vec_id, score).

    `queries` are rows of `vectors`; none finds itself. Ties go to the smaller id. Vectors that
    are null, zero, of another length than most, or hold null or non-finite components take no part.

    Lists of equal size are fitted to a bounded sample; every vector is put in the list of the
    nearest centroid and of those at most `copies` times as far. A query reads the lists at most
    `probes` times as far as its nearest, up to `most_probes`, and enough to find `k` others. Scores
    are exact; which neighbours are found is approximate. Equal vectors are searched once.
    """
    good = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).where("id is not null and vector is not null").where(good)
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if length is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == length.n)
    same = [F.xxhash64("vector").alias("h"), F.hash("vector").alias("g")]
    first = rows.groupBy(*same).agg(F.min("id").alias("rep"))
    twins = saved(rows.select("id", *same).join(first, ["h", "g"]).select("id", "rep"))
    # ids that a vector stands for: k + 1 of them are enough for any query
    stands = twins.withColumn("n", F.row_number().over(Window.partitionBy("rep").orderBy("id"))).where(F.col("n") <= k + 1).select("rep", "id")
    distinct = saved(rows.join(twins.where("id = rep").select("id"), "id"))
    count = distinct.count()
    sample = distinct.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < min(1.0, SAMPLE / count) * (1 << 30)).orderBy("id").select("vector").toArrow()
    lists = fit_lists(matrix(sample.column("vector")), min(MOST_LISTS, max(1, min(count, sample.num_rows) // PER_LIST)))

    kind = f"id long, vector {dict(rows.dtypes)['vector']}, list int"
    posted = saved(distinct.mapInArrow(_assign(lists, copies, most_copies), kind))
    sizes = np.zeros(len(lists.centroids), np.int64)
    for r in posted.groupBy("list").count().collect():
        sizes[r.list] = r["count"]
    asked = queries.select(F.col(key).cast("long").alias("query_id")).join(twins, F.col("query_id") == F.col("id")).select("query_id", "rep")
    wanted = distinct.join(asked.select(F.col("rep").alias("id")).distinct(), "id")
    probed = saved(wanted.select("id", "vector").mapInArrow(_assign(lists, probes, most_probes, sizes, most_copies * (k + 2)), kind))
    # a long list is dealt out in parts, and so are its queries; each part meets each
    parts = posted.groupBy("list").agg(F.ceil(F.count("*") / PART).alias("parts")).join(probed.groupBy("list").agg(F.ceil(F.count("*") / PART).alias("shares")), "list")

    def dealt(df: DataFrame, is_query: bool) -> DataFrame:
        own, other = ("shares", "parts") if is_query else ("parts", "shares")
        mine, theirs = F.pmod(F.xxhash64("id"), F.col(own)), F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        met = df.join(parts, "list").select("id", "vector", "list", mine.alias("mine"), theirs.alias("theirs"))
        pair = ("theirs", "mine") if is_query else ("mine", "theirs")
        return met.select(F.xxhash64("list", *pair).alias("task"), F.lit(is_query).alias("is_query"), "id", "vector")

    together = dealt(posted, False).unionByName(dealt(probed, True)).repartition("task").sortWithinPartitions("task")
    scored = together.mapInArrow(_score(k + 1), "query long, id long, score double").groupBy("query", "id").agg(F.max("score").alias("score"))
    best = scored.withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy(F.round("score", DIGITS).desc(), "id"))).where(F.col("n") <= k + 1)
    found = asked.join(best.select(F.col("query").alias("rep"), F.col("id").alias("near"), "score"), "rep").join(stands.withColumnRenamed("rep", "near"), "near").where("id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.round("score", DIGITS).desc(), "id"))
    return found.select("query_id", rank.alias("rank"), F.col("id").alias("vec_id"), "score").where(F.col("rank") <= k)


def neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings to every fiftieth, among all."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
