"""Similarity join of documents on their word shingles, with Bayesian pruning of candidates."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupulse.llm.components import components
from edupulse.llm.tables import runs, saved
from edupulse.llm.words import mix, pieces, shingles, words

#: Hash functions compared at a time, and how many there are.
STEP, HASHES = 16, 96
#: 24 bands of four: two documents at 0.8 miss each other in all bands three times in a million.
BANDS, ROWS = 24, 4
#: Pairs compared at once within a task; shingles and documents that a block holds, about.
PAIRS, BLOCK, BLOCK_DOCS = 1 << 19, 1 << 18, 1 << 10
_MULTIPLIER = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def _signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash values (text, function) of texts that all have shingles."""
    out = np.empty((len(first) - 1, HASHES), np.uint32)
    for j in range(HASHES):
        out[:, j] = np.minimum.reduceat((hashes * _MULTIPLIER[j]) >> np.uint64(32), first[:-1])
    return out


def _sketch(text: str, size: int):
    """A function that makes (id, set_hash, n, bands) of batches of (id, text); texts without words are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text):
                hashes, first = shingles(words(piece.column(text)), size)
                full = np.flatnonzero(np.diff(first))
                if not len(full):
                    continue
                begin = np.append(first[full], len(hashes))
                # equal sets of shingles have equal hashes, however often a shingle occurs
                owner = np.repeat(np.arange(len(full)), np.diff(begin))
                order = np.lexsort((hashes, owner))
                fresh = np.ones(len(hashes), bool)
                fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
                distinct, at = hashes[order][fresh], np.searchsorted(owner[order][fresh], np.arange(len(full)))
                signature = _signatures(distinct, np.append(at, len(distinct))).astype(np.uint64)
                bands = np.zeros((len(full), BANDS), np.uint64)
                for r in range(ROWS):
                    bands = mix(bands + signature[:, r : BANDS * ROWS : ROWS] + np.uint64(r + 1))
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
                sets = [np.add.reduceat(mix(distinct + np.uint64(k)), at).view(np.int64) for k in (1, 2)]
                flat = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel().view(np.int64))
                n = np.diff(np.append(at, len(distinct)))
                yield pa.RecordBatch.from_arrays([piece.column("id").take(pa.array(full)), *map(pa.array, sets), pa.array(n), flat], ["id", "set_a", "set_b", "n", "bands"])

    return run


@cache
def least_matches(threshold: float, tolerance: float) -> list[int]:
    """For each STEP hashes compared: the fewest matches with which a pair stays.

    With a uniform prior, m matches of n leave a similarity of `threshold` or more the
    probability P(Binomial(n + 1, threshold) <= m).
    """
    out = []
    for n in range(STEP, HASHES + 1, STEP):
        below, m = 0.0, -1
        while below < tolerance:
            m += 1
            below += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def _similar(hashes: np.ndarray, first: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float, tolerance: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs i < j of documents (i in `left`, j in `right`) whose shingle sets reach the threshold, in portions."""
    size = np.diff(first)
    signature = _signatures(hashes, first)
    # a shingle that one document alone has can't be shared: the others get a bit each
    _, number, count = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = count[number] > 1
    bit = (np.cumsum(count > 1) - 1)[number[shared]]
    owner = np.repeat(np.arange(len(size)), size)[shared]
    bits = np.zeros((len(size), int((count > 1).sum()) // 8 + 1), np.uint8)
    np.bitwise_or.at(bits, (owner, bit >> 3), np.left_shift(1, bit & 7).astype(np.uint8))
    keep = least_matches(threshold, tolerance)
    rows = max(1, PAIRS // max(1, len(right)))
    for at in range(0, len(left), rows):
        i, j = (x.ravel() for x in np.meshgrid(left[at : at + rows], right, indexing="ij"))
        possible = (i < j) & (np.minimum(size[i], size[j]) >= threshold * np.maximum(size[i], size[j]))
        i, j = i[possible], j[possible]
        matches = np.zeros(len(i), np.int64)
        for k, least in enumerate(keep):
            part = slice(k * STEP, (k + 1) * STEP)
            matches += (signature[i, part] == signature[j, part]).sum(1)
            i, j, matches = (x[matches >= least] for x in (i, j, matches))
        portion = max(1, (1 << 25) // bits.shape[1])
        for k in range(0, len(i), portion):
            a, b = i[k : k + portion], j[k : k + portion]
            both = np.bitwise_count(bits[a] & bits[b]).sum(1, dtype=np.int64)
            true = both >= threshold * (size[a] + size[b] - both) - 1e-9
            yield a[true], b[true]


def _compare(text: str, size: int, threshold: float, tolerance: float):
    """A function that compares the documents of each block pair and returns (id, links, root)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, "task"):
            hashes, first = [], [0]
            for batch in group.to_batches():
                for piece in pieces(batch, text):
                    h, f = shingles(words(piece.column(text)), size)
                    for k in range(piece.num_rows):
                        hashes.append(np.unique(h[f[k] : f[k + 1]]))
                        first.append(first[-1] + len(hashes[-1]))
            ids, copies, side = (group.column(c).to_numpy() for c in ("id", "copies", "side"))
            links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))

            def top(x: int, root: np.ndarray = root) -> int:
                while root[x] != x:
                    root[x] = root[root[x]]
                    x = root[x]
                return x

            # side 0: both of a block of its own; 1 and 2: the two blocks of a pair
            order = np.argsort(side, kind="stable")
            joined, ends = np.concatenate(hashes), np.array(first)
            joined = np.concatenate([joined[ends[k] : ends[k + 1]] for k in order])
            ends = np.concatenate([[0], np.cumsum(np.diff(ends)[order])])
            sides = side[order]
            left, right = (np.flatnonzero(sides != 2), np.flatnonzero(sides != 1))
            for a, b in _similar(joined, ends, left, right, threshold, tolerance):
                a, b = order[a], order[b]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                for x, y in set(zip(a.tolist(), b.tolist(), strict=True)) if len(a) < 64 else _forest(a, b, len(ids)):
                    x, y = top(x), top(y)
                    if x != y:
                        low, high = (x, y) if ids[x] < ids[y] else (y, x)
                        root[high] = low
            linked = np.flatnonzero(links)
            if len(linked):
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(links[linked]), pa.array(ids[[top(x) for x in linked]])], ["id", "links", "root"])

    return run


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> list[tuple[int, int]]:
    """Pairs that connect whatever (a, b) connect: few, so that the caller may walk them one by one."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        if (label == before).all():
            return [(k, int(x)) for k, x in enumerate(label) if k != x]


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """Join documents whose sets of `size`-word shingles have a Jaccard similarity of `threshold` or more.

    Returns (doc_id, class_id, links) for every row of `docs`: the smallest id it is
    connected to by links, and how many other documents it reaches the threshold with,
    copies included. A text of fewer than `size` words has one shingle of all its words.
    A text that is null or has no words is alone, with 0 links. Ids must be unique
    integers; other columns are not read.

    1. Documents with equal shingle sets become one, with a number of copies.
    2. MinHash bands find which of the others may be similar; whatever they connect is a family.
    3. Each family is compared within a task, or, if large, as pairs of blocks of bounded
       size: MinHash values are compared 16 at a time, a pair is dropped when its posterior
       probability of reaching the threshold falls below `tolerance`, and the rest is
       decided by the exact sets. Tasks return counts and a forest, never the pairs.
    """
    own = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("_text"))
    sketch = saved(own.mapInArrow(_sketch("_text", size), "id long, set_a long, set_b long, n long, bands array<long>"))
    same = ["set_a", "set_b"]
    first = saved(sketch.groupBy(*same).agg(F.min("id").alias("rep"), F.count("*").alias("copies")))
    reps = sketch.join(first.select(F.col("rep").alias("id"), "copies"), "id")
    band = reps.select("id", F.explode("bands").alias("band"))
    hubs = band.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("c")).where("c > 1").drop("c")
    family = components(band.join(hubs, "band").where("id != hub").select(F.col("id").alias("src"), F.col("hub").alias("dst")))
    family = saved(family.unionByName(family.select(F.col("component").alias("id"), "component").distinct()))

    members = family.join(reps.select("id", "copies", "n"), "id")
    blocks = members.groupBy("component").agg(F.ceil(F.greatest(F.sum("n") / BLOCK, F.count("*") / BLOCK_DOCS)).cast("int").alias("blocks"))
    members = members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    # block x meets itself (side 0) and every other block, as the first of the pair or the second
    pair = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda o: F.struct(F.xxhash64("component", F.least("block", o), F.greatest("block", o)).alias("task"), F.when(o == F.col("block"), 0).when(o > F.col("block"), 1).otherwise(2).alias("side")),
    )
    tasks = members.select("id", "copies", F.explode(pair).alias("p")).select("id", "copies", "p.*")
    compared = saved(
        tasks.join(own, "id").repartition("task").sortWithinPartitions("task").mapInArrow(_compare("_text", size, threshold, tolerance), "id long, links long, root long")
    )
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    classes = components(compared.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    found = first.join(links.withColumnRenamed("id", "rep"), "rep", "left").join(classes.withColumnRenamed("id", "rep"), "rep", "left")
    found = found.select(*same, F.coalesce("component", "rep").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    known = sketch.select("id", *same).join(found, same).select("id", "class_id", "links")
    return own.select("id").join(known, "id", "left").select(F.col("id").alias("doc_id"), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near duplicates and its number of links."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
