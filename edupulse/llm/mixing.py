"""Mix sources to target weights by dependent rounding of copy numbers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupulse.llm.tables import runs, saved
from edupulse.llm.words import mix

#: Documents rounded together in a task, and tasks whose residuals meet in the next level of the tree.
GROUP, FAN_IN = 100_000, 64


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share `total` by weight; whatever exceeds `most` times a source's size is shared again among the others."""
    out = [0.0] * len(sizes)
    open_, rest = [k for k, s in enumerate(sizes) if s > 0], float(total)
    while open_:
        unit = rest / sum(weights[k] for k in open_)
        above = [k for k in open_ if unit * weights[k] > most * sizes[k]]
        for k in above or open_:
            out[k] = float(most * sizes[k]) if above else unit * weights[k]
        if not above:
            break
        rest -= sum(out[k] for k in above)
        open_ = [k for k in open_ if k not in set(above)]
    return out


def _pivot(size: np.ndarray, chance: np.ndarray, order: np.ndarray, seed: int) -> np.ndarray:
    """Round all chances but one to 0 or 1, keeping the sum of size * chance and each expectation.

    Neighbours are paired and mass moves from one to the other, at random either way, until
    one of them is 0 or 1; the rest is paired again.
    """
    chance = chance.copy()
    alive = np.flatnonzero((chance > 0) & (chance < 1))
    level = 0
    while len(alive) > 1:
        odd = alive[len(alive) // 2 * 2 :]
        a, b = alive[: len(alive) // 2 * 2 : 2], alive[1 : len(alive) // 2 * 2 : 2]
        level += 1
        draw = (mix(order[a] ^ mix(order[b] + np.uint64(seed + level))) >> np.uint64(11)).astype(np.float64) / 2.0**53
        room_a, room_b = (1 - chance[a]) * size[a], (1 - chance[b]) * size[b]
        mass_a, mass_b = chance[a] * size[a], chance[b] * size[b]
        up, down = np.minimum(room_a, mass_b), np.minimum(mass_a, room_b)
        rises = draw * (up + down) < down
        full_a, full_b = np.where(rises, room_a <= mass_b, False), np.where(rises, False, room_b <= mass_a)
        none_a, none_b = np.where(rises, False, mass_a <= room_b), np.where(rises, mass_b <= room_a, False)
        moved = np.where(rises, up, -down)
        chance[a] = np.where(full_a, 1.0, np.where(none_a, 0.0, np.clip((mass_a + moved) / size[a], 0, 1)))
        chance[b] = np.where(full_b, 1.0, np.where(none_b, 0.0, np.clip((mass_b - moved) / size[b], 0, 1)))
        alive = np.concatenate([a, b]).reshape(2, -1).T.ravel()
        alive = np.concatenate([alive[(chance[alive] > 0) & (chance[alive] < 1)], odd])
    return chance


def _round(seed: int, last: bool):
    """A function that rounds the chances of each task's rows; the last level also settles what is left, by its chance."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, "task"):
            group = group.combine_chunks()
            order = group.column("order").to_numpy().view(np.uint64)
            chance = _pivot(group.column("size").to_numpy().astype(np.float64), group.column("chance").to_numpy(), order, seed)
            if last:
                left = (chance > 0) & (chance < 1)
                chance[left] = (mix(order[left] + np.uint64(seed)) >> np.uint64(11)).astype(np.float64) / 2.0**53 < chance[left]
            yield from group.set_column(group.column_names.index("chance"), "chance", pa.array(chance)).to_batches()

    return run


def mix_sources(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", weights: Sequence[float] = (1, 2, 3), share: float = 1.0, most: int = 3, seed: int = 7
) -> DataFrame:
    """Choose how often a mix takes each document so that each source comes near its target size.

    A document's size is its number of runs of non-space characters; null has 0. Sources
    are taken by code point, null last, and get `weights` in turn; together they get `share`
    of all sizes, and none more than `most` times its own. Returns (doc_id, size,
    source_size, target, copies) for every row of `docs`, with at most `most` copies. A source's
    taken size differs from its target by less than its largest document. The same rows
    give the same mix, however they are partitioned.

    Each document's expected number of copies is target / source_size. Its fraction is
    rounded by moving mass between pairs of documents, first in groups of bounded size, then
    among the one document that each group leaves open, and so on up a tree. The table of
    sources (one row each) is held by the driver.
    """
    sized = saved(
        docs.select(F.col(key).alias("doc_id"), F.col(source).alias("source"), F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"))
    )
    found = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")).collect()
    found.sort(key=lambda r: (r.source is None, r.source))
    sizes = [r.source_size for r in found]
    wanted = targets(sizes, [weights[k % len(weights)] for k in range(len(found))], share * sum(sizes), most)
    groups = [-(-r.n // GROUP) for r in found]
    per_source = docs.sparkSession.createDataFrame(
        [(k, r.source, r.source_size, t, t / max(1, r.source_size), g) for k, (r, t, g) in enumerate(zip(found, wanted, groups, strict=True))],
        "number int, name string, source_size long, target double, rate double, groups int",
    )
    order = F.xxhash64("doc_id", "size", F.lit(seed))
    open_ = sized.join(per_source, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_size", "target", "number", order.alias("order"), F.floor("rate").cast("long").alias("whole"),
        F.when(F.col("size") > 0, F.col("rate") - F.floor("rate")).otherwise(0.0).alias("chance"), F.pmod(order, F.col("groups")).alias("group"),
    )
    parts, width = [], max(groups, default=1)
    while True:
        task = open_.withColumn("task", F.xxhash64("number", "group"))
        rounded = saved(task.repartition("task").sortWithinPartitions("task", "order", "size").mapInArrow(_round(seed + len(parts), width == 1), task.schema))
        parts.append(rounded.where("chance in (0, 1)"))
        if width == 1:
            break
        open_ = rounded.where("chance not in (0, 1)").withColumn("group", F.floor(F.col("group") / FAN_IN)).drop("task")
        width = -(-width // FAN_IN)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("doc_id", "size", "source_size", "target", (F.col("whole") + F.col("chance").cast("long")).alias("copies"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with weights 1, 2, 3 takes from each document, repeats counted."""
    mixed = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
