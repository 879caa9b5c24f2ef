"""Exact search for the largest inner products: vectors in buckets by length, each pruned in its own way."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edupulse.llm.tables import numbered, saved

#: Vectors in a bucket; each round searches so many times as many buckets as all before.
BUCKET, GROWTH = 8192, 8
#: Coordinates tried to narrow a query's candidates down, and how much fewer these must be to pay.
FOCUS, GAIN = 4, 8
#: Rounding of double-precision products, as a share of the lengths' product.
SLACK = 1e-9


class Bucket:
    """Vectors of similar length, longest first. Of equal vectors the `most` smallest ids stay: no query needs more."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, most: int) -> None:
        order = np.lexsort((ids, *x.T))
        ids, x = ids[order], x[order]
        fresh = np.append(True, (x[1:] != x[:-1]).any(1))
        nth = np.arange(len(x)) - np.maximum.accumulate(np.where(fresh, np.arange(len(x)), 0))
        ids, x = ids[nth < most], x[nth < most]
        length = np.linalg.norm(x.astype(np.float64), axis=1)
        order = np.argsort(-length, kind="stable")
        self.ids, self.whole, self.length = ids[order], x[order], length[order]
        self.rough = self.whole.astype(np.float64)
        unit = self.rough / np.maximum(self.length, 1e-300)[:, None]
        self.by = np.argsort(unit, 0, kind="stable").T
        self.along = np.take_along_axis(unit, self.by.T, 0).T

    def candidates(self, q: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, list[np.ndarray | None]]:
        """For each query, how many of the longest vectors can reach its bound, and a shorter list where one coordinate gives it.

        A vector whose cosine with the query is t or more has each coordinate near t times the
        query's. `t` is what the bucket's longest vector needs to reach the bound.
        """
        norm = np.maximum(np.linalg.norm(q, axis=1), 1e-300)
        longest = np.searchsorted(-self.length, -(bound / norm) * (1 - SLACK) + SLACK, "right")
        longest[bound <= 0] = len(self.ids)
        t = np.clip(bound / norm / max(self.length[0], 1e-300) - SLACK, 0, 1)
        lists: list[np.ndarray | None] = [None] * len(q)
        if not q.shape[1]:
            return longest, lists
        focus = np.argsort(-np.abs(q), 1)[:, :FOCUS]
        own = np.take_along_axis(q, focus, 1) / norm[:, None]
        reach = np.sqrt((1 - t**2)[:, None] * np.maximum(1 - own**2, 0)) + 2 * np.sqrt(SLACK)
        low, high = np.zeros(focus.shape, np.int64), np.zeros(focus.shape, np.int64)
        for f in np.unique(focus):
            here = focus == f
            middle = (own * t[:, None])[here]
            low[here] = np.searchsorted(self.along[f], middle - reach[here], "left")
            high[here] = np.searchsorted(self.along[f], middle + reach[here], "right")
        best = np.argmin(high - low, 1)
        for k in np.flatnonzero((t > 0) & ((high - low).min(1) * GAIN < longest)):
            listed = self.by[focus[k, best[k]], low[k, best[k]] : high[k, best[k]]]
            lists[k] = listed[listed < longest[k]]
        return longest, lists

    def search(self, ids: np.ndarray, x: np.ndarray, bound: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
        """(query, id, product): the `k` best of each query that reach its bound, ties to smaller ids."""
        q = x.astype(np.float64)
        longest, lists = self.candidates(q, bound)
        dense = np.array([found is None for found in lists])
        most = int(longest[dense].max(initial=0))
        products = iter(q[dense] @ self.rough[:most].T)
        for n, found in enumerate(lists):
            if found is None:
                found, rough = np.arange(longest[n]), next(products)[: longest[n]]
            else:
                rough = self.rough[found] @ q[n]
            other = self.ids[found] != ids[n]
            found, rough = found[other], rough[other]
            if not len(found):
                continue
            least = bound[n] if len(rough) <= k else max(bound[n], np.partition(rough, -k)[-k])
            found = found[rough >= least - SLACK * self.length[0] * np.linalg.norm(q[n]) - SLACK]
            exact = self.whole[found] @ x[n]
            for i in np.lexsort((self.ids[found], -exact))[:k]:
                yield int(ids[n]), int(self.ids[found[i]]), int(exact[i])


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1) if len(column.flatten()) else np.zeros((len(column), 0), np.int64)


def _retrieve(k: int):
    """A function that searches sorted partitions, in which each bucket's vectors come before its queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, bucket = None, [], None
        for batch in batches:
            task, asks = batch.column("task"), batch.column("is_query")
            change = pc.or_(pc.not_equal(task[1:], task[:-1]), pc.not_equal(asks[1:], asks[:-1]))
            cuts = [0, *(c + 1 for c in pc.indices_nonzero(change).to_pylist()), batch.num_rows]
            for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
                part = batch.slice(begin, end - begin)
                if not part.num_rows:
                    continue
                if part.column("task")[0].as_py() != at:
                    at, held, bucket = part.column("task")[0].as_py(), [], None
                ids, x = part.column("id").to_numpy(), _vectors(part.column("vector"))
                if not part.column("is_query")[0].as_py():
                    held.append((ids, x))
                    continue
                if held and bucket is None:
                    bucket, held = Bucket(*(np.concatenate(c) for c in zip(*held, strict=True)), k + 1), []
                bound = part.column("bound").to_numpy()
                for some in range(0, len(ids) if bucket else 0, 256):
                    found = list(bucket.search(ids[some : some + 256], x[some : some + 256], bound[some : some + 256], k))
                    columns = zip(*found, strict=True) if found else [[]] * 3
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return run


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The `k` of `vectors` with the largest inner products with each of `queries`: (query_id, rank, vec_id, score).

    `queries` are rows of `vectors`, which hold whole numbers and have unique ids; none finds
    itself. The result is exact; ties go to the smaller id. Vectors that are null or hold null take no
    part, and vectors of different size never meet. Products must fit into 64 bits.

    Buckets hold vectors of similar length. The longest are searched first; what they give is a
    bound for the later ones. A bucket that is too short for a query's bound is skipped. In the
    others the bound becomes the least cosine that a vector needs, and by that either one
    coordinate or the length alone narrows the candidates down before products are computed.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("vector")).where("id is not null and vector is not null")
    rows = rows.where(F.forall("vector", lambda x: x.isNotNull())).select("id", "vector", F.size("vector").alias("dims"), length.alias("length"), (-length).alias("shortness"))
    stored = saved(numbered(rows, "dims", "shortness", "id").select("id", "vector", "dims", "length", F.floor(F.col("index") / BUCKET).alias("bucket")))
    # one number for every bucket of 8,192 vectors
    lengths = saved(stored.groupBy("dims", "bucket").agg(F.max("length").alias("longest")).groupBy("dims").agg(F.transform(F.sort_array(F.collect_list(F.struct("bucket", "longest"))), lambda b: b.longest).alias("lengths")))
    asked = saved(stored.drop("bucket").join(queries.select(F.col(key).cast("long").alias("id")).distinct(), "id").join(F.broadcast(lengths), "dims"))
    begin, end, last = 0, 1, lengths.agg(F.max(F.size("lengths"))).first()[0] or 0
    best = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    while begin < last:
        bound = best.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("bound"))
        open_ = asked.join(bound, "id", "left").withColumn("bound", F.coalesce("bound", F.lit(float("-inf"))))
        enough = lambda b: F.element_at("lengths", (b + 1).cast("int")) * F.col("length") * (1 + SLACK) >= F.col("bound")
        span = F.when(F.size("lengths") > begin, F.sequence(F.lit(begin), F.least(F.lit(end), F.size("lengths")) - 1))
        open_ = open_.select("id", "vector", "dims", "bound", F.explode(F.filter(span, enough).cast("array<long>")).alias("bucket"))
        searched = stored.where(F.col("bucket").between(begin, end - 1)).select("id", "vector", "dims", F.lit(None).cast("double").alias("bound"), "bucket")
        both = searched.withColumn("is_query", F.lit(False)).unionByName(open_.withColumn("is_query", F.lit(True))).withColumn("task", F.shiftleft(F.col("dims").cast("long"), 40) + F.col("bucket"))
        found = both.repartition("task").sortWithinPartitions("task", "is_query").mapInArrow(_retrieve(k), "query_id long, vec_id long, score long")
        best = saved(best.drop("rank").unionByName(found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
        begin, end = end, end * (GROWTH + 1)
    return best


def embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding, among all, in whole 256ths."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = rows.where(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return largest_products(whole, whole.where("vec_id % 50 = 0"))
