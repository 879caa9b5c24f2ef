"""A manifest that proves which documents a data set holds: a Merkle tree kept as a postorder log.

Each group of documents (a language, say) has a tree of its own, whose nodes stand for up to
eight children; the groups' roots make up one more tree. A document's proof is the siblings on
its way to the root: who knows the root needs nothing else to check the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from edupulse.llm.tables import numbered, saved

#: Children of a node.
FANOUT = 8
_STEPS = "array<struct<before: string, after: string>>"


def leaf_digest(*columns: Column | str) -> Column:
    """SHA-256 over a row's values, each as its length in bytes, a colon and the value, or `-` if null."""
    texts = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def height(leaves: int) -> int:
    """Levels above the leaves of a whole tree."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FANOUT), levels + 1
    return levels


def postorder(leaves: list[str], levels: int) -> list[str]:
    """All nodes of a tree over `leaves`, each as soon as its last child is there."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels + 1)]
    for at, node in enumerate(leaves, 1):
        level = 0
        log.append(node)
        waiting[0].append(node)
        while level < levels and (len(waiting[level]) == FANOUT or at == len(leaves)):
            log.append(sha256("".join(waiting[level]).encode()).hexdigest())
            waiting[level].clear()
            level += 1
            waiting[level].append(log[-1])
    return log


def position(level: int, index: np.ndarray, leaves: int, levels: int) -> np.ndarray:
    """Where the log holds the given nodes of a level: the nodes completed by then, told from subtree sizes alone."""
    begun = index * FANOUT**level
    done = np.minimum(begun + FANOUT**level, leaves)
    within = sum(-(-done // FANOUT**j) for j in range(level + 1))
    return within + sum(begun // FANOUT**j for j in range(level + 1, levels + 1)) - 1


def _builder(most: int):
    """A function that turns the leaves of an aligned block, of up to `most` levels, into a segment of the log."""

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("index")
        size, index = table.column("size")[0].as_py(), table.column("index")[0].as_py()
        levels = min(most, height(size))
        log = postorder(table.column("leaf").to_pylist(), levels)
        lists = {c: pa.array([table.column(c).to_pylist()], pa.list_(table.schema.field(c).type)) for c in ("key", "received")}
        whole = size <= FANOUT**most
        return pa.table({"tree": table.column("tree")[:1], "block": [index // FANOUT**most], "size": [size], "levels": pa.array([levels], pa.int32()), "whole": [whole], "nodes": [bytes.fromhex("".join(log))], "top": [log[-1]], **lists})

    return build


def append_log(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The log of every tree over (tree, index, size, key, leaf, received), in tiers of segments.

    Builders take aligned blocks of FANOUT ** levels leaves and write their nodes in completion
    order. The blocks' tops are the leaves of the next tier, until each tree has a single top.
    """
    tiers, kind, block = [], dict(leaves.dtypes)["key"], FANOUT**levels
    while True:
        schema = f"tree string, block long, size long, levels int, whole boolean, nodes binary, top string, key array<{kind}>, received array<string>"
        tiers.append(saved(leaves.groupBy("tree", F.floor(F.col("index") / block)).applyInArrow(_builder(levels), schema)))
        rest = tiers[-1].where("not whole")
        if rest.isEmpty():
            return tiers
        leaves = rest.select("tree", F.col("block").alias("index"), F.ceil(F.col("size") / block).alias("size"), F.col("block").alias("key"), F.col("top").alias("leaf"), F.lit(None).cast("string").alias("received"))
        kind = "bigint"


def tops(tiers: list[DataFrame]) -> DataFrame:
    """The root (tree, top) of each tree."""
    return reduce(DataFrame.unionByName, (t.where("whole").select("tree", "top") for t in tiers))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _ways(row: dict) -> Iterator[tuple[int, str, list[dict]]]:
    """(place in the block, leaf, siblings by level) for each leaf of a segment; siblings are found by their positions."""
    leaves, levels = len(row["key"]), row["levels"]
    nodes = row["nodes"].hex()
    count, ways = leaves, []
    for level in range(levels + 1):
        at = (position(level, np.arange(count), leaves, levels) * 64).tolist()
        ways.append([nodes[p : p + 64] for p in at])
        count = -(-count // FANOUT)
    steps = [[{"before": "".join(level[i - i % FANOUT : i]), "after": "".join(level[i + 1 : i - i % FANOUT + FANOUT])} for i in range(len(level))] for level in ways[:-1]]
    for i in range(leaves):
        yield i, ways[0][i], [step[i // FANOUT**level] for level, step in enumerate(steps)]


def _hand_down(key: pa.DataType):
    """A function that gives each leaf of a segment its whole way up: its siblings within the segment, then the segment's own way."""
    kind = pa.schema([("tree", pa.string()), ("key", key), ("steps", pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))), ("subroot", pa.string()), ("root", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            out = [{"tree": row["tree"], "key": row["key"][i], "steps": own + row["steps"], "subroot": row["subroot"], "root": row["root"]} for i, _, own in _ways(row)]
            for begin in range(0, len(out), 512):
                yield pa.RecordBatch.from_pylist(out[begin : begin + 512], kind)

    return run


def _fold(key: pa.DataType):
    """A function that gives each document's proof, and the root that the proof gives for the leaf as received."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            leaves, proofs, folded = [], [], []
            for i, leaf, own in _ways(row):
                way = own + row["steps"]
                leaves.append(leaf)
                proofs.append(sha256("".join(s["before"] + s["after"] for s in way).encode()).hexdigest())
                node = row["received"][i] or leaf
                for s in way:
                    node = sha256((s["before"] + node + s["after"]).encode()).hexdigest()
                folded.append(node)
            subroot, root = (pa.array([row[c]] * len(leaves)) for c in ("subroot", "root"))
            columns = [pa.array(row["key"], key), pa.array(leaves), subroot, root, pa.array(proofs), pa.array(folded), pa.array([f == row["root"] for f in folded])]
            yield pa.RecordBatch.from_arrays(columns, ["key", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    return run


def _ways_down(tiers: list[DataFrame], ways: DataFrame) -> DataFrame:
    """The lowest segments with their ways up, handed down tier by tier from those of the trees' tops (tree, steps, subroot, root)."""
    joined = None
    for tier in reversed(tiers):
        lower = joined
        joined = tier.where("whole").join(ways, "tree")
        if lower is not None:
            handed = saved(lower.mapInArrow(_hand_down(pa.int64()), f"tree string, key long, steps {_STEPS}, subroot string, root string"))
            joined = joined.unionByName(tier.where("not whole").join(handed.withColumnRenamed("key", "block"), ["tree", "block"]))
    return joined


def audit(leaves: DataFrame, key: str = "doc_id", group: str = "lang", leaf: str = "leaf", received: str | None = None, levels: int = 4) -> DataFrame:
    """Check each row against the manifest of all rows: (key, leaf, subroot, root, proof_sha256, folded_root, verified).

    `leaf` holds the digests that the manifest is made of (see `leaf_digest`), `received` those
    of the rows as they arrived; null or no such column: unchanged. Rows of a `group` are in
    order of their key, equal keys by digest, groups in the order of their UTF-8 bytes; null
    comes first in both. `subroot` and `root` are the roots of the group and of all. The proof
    is all siblings from the row's run upwards, from left to right; `proof_sha256` is their
    digest. `folded_root` is what the proof gives for the digest received, and a row is
    `verified` if that is the root. No rows give no result. A task builds up to `levels` levels.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    other = F.col(received) if received else F.lit(None).cast("string")
    rows = saved(leaves.select(tree.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("leaf"), F.when(other != F.col(leaf), other).alias("received")))
    tiers = append_log(numbered(rows, "tree", "key", "leaf"), levels)
    roots = tops(tiers)
    upper = append_log(numbered(roots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("top").alias("leaf"), F.lit(None).cast("string").alias("received")), "tree", "key"), levels)
    start = tops(upper).select("tree", F.array().cast(_STEPS).alias("steps"), F.lit(None).cast("string").alias("subroot"), F.col("top").alias("root"))
    ways = _ways_down(upper, start).mapInArrow(_hand_down(pa.string()), f"tree string, key string, steps {_STEPS}, subroot string, root string")
    ways = saved(ways.select(F.col("key").alias("tree"), "steps", "root").join(roots.withColumnRenamed("top", "subroot"), "tree"))
    kind = rows.schema["key"].dataType
    schema = f"key {kind.simpleString()}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return _ways_down(tiers, ways).mapInArrow(_fold(to_arrow_type(kind)), schema).withColumnRenamed("key", key)
