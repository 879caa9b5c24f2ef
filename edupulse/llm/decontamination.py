"""Find benchmark passages in documents: a q-gram filter over diagonal bands, then banded alignment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupulse.llm.words import LETTER, pieces, text_bytes

#: Bytes in a q-gram, at most, and bytes of benchmark text that a task holds at once.
Q, BLOCK = 8, 1 << 20
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes without punctuation and white space, each text's first, where they stood, and all bytes."""
    data, at = text_bytes(pc.utf8_lower(texts))
    place = np.flatnonzero(LETTER[data])
    return data[place], np.searchsorted(place, at), place, data


def grams(z: np.ndarray, q: int = Q) -> np.ndarray:
    """The q bytes from each place on as one number."""
    if q < Q:
        return grams(np.append(z, np.zeros(Q - q, np.uint8))) & np.uint64((1 << 8 * q) - 1)
    out = np.empty(max(0, len(z) - Q + 1), np.uint64)
    for r in range(min(Q, len(out))):
        out[r::Q] = z[r : r + (len(z) - r) // Q * Q].view(np.uint64)
    return out


def edits(item: np.ndarray, text: np.ndarray, low: int, high: int) -> int:
    """Fewest edits between `item` and any part of `text` on alignments that stay on diagonals low to high (text place less item place)."""
    width = high - low + 1
    step, far = np.arange(width), len(item) + len(text)
    place = low + step
    row = np.where((place >= 0) & (place <= len(text)), 0, far)
    padded = np.zeros(len(text) + len(item) + 2 * width + abs(low) + 2, np.int16) - 1
    shift = max(0, -low) + 1
    padded[shift : shift + len(text)] = text
    for j, byte in enumerate(item, 1):
        seen = padded[shift + low + j - 1 : shift + low + j - 1 + width]
        now = row + (seen != byte)
        now[:-1] = np.minimum(now[:-1], row[1:] + 1)
        inside = (place + j >= 0) & (place + j <= len(text))
        now = np.where(inside, now, far)
        row = np.where(inside, np.minimum.accumulate(now - step) + step, far)
    return int(row.min(initial=far))


def _search(items: list[tuple[object, str]], rate: float):
    """A function that finds the benchmark `items` in batches of (key, _text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        z, first, _, _ = letters(pa.array([t for _, t in items], pa.string()))
        size = np.diff(first)
        budget = (size * rate).astype(np.int64)
        # short texts need shorter q-grams, so that one is left whole whatever the edits
        length = np.where(size < Q, 0, np.minimum(Q, size // (budget + 1)))
        least = size - length + 1 - length * budget
        owner, index = np.repeat(np.arange(len(items)), size), []
        for q in np.unique(length[length > 0]).tolist():
            codes = grams(z, q)
            at = np.flatnonzero(length[owner[: len(codes)]] == q)
            at = at[at + q <= first[owner[at] + 1]]
            at = at[np.argsort(codes[at], kind="stable")]
            codes = codes[at]
            bits = np.uint64(64 - max(16, int(len(codes)).bit_length() + 5))
            present = np.zeros(1 << (64 - int(bits)), bool)
            present[(codes * _SPREAD) >> bits] = True
            index.append((q, codes, at, bits, present))
        for batch in batches:
            for piece in pieces(batch, "_text") if index else ():
                text, begin, place, data = letters(piece.column("_text"))
                hits, matches = [], []
                for q, codes, at, bits, present in index:
                    own = grams(text, q)
                    hit = np.flatnonzero(present[(own * _SPREAD) >> bits])
                    low = np.searchsorted(codes, own[hit])
                    count = np.searchsorted(codes, own[hit], "right") - low
                    hits.append(np.repeat(hit, count))
                    matches.append(at[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())])
                hit, match = np.concatenate(hits), np.concatenate(matches)
                which, item = np.searchsorted(begin, hit, "right") - 1, owner[match]
                diagonal = hit - begin[which] - (match - first[item]) + size[item]
                # bands are twice as wide as the budget and overlap by half: one holds a whole alignment
                band = diagonal // (budget[item] + 1)
                keys = np.stack([np.concatenate([which, which]), np.concatenate([item, item]), np.concatenate([band, band - 1])])
                order = np.lexsort(keys[::-1])
                keys = keys[:, order]
                new = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(0))) if len(order) else order
                total = np.diff(np.append(new, len(order)))
                found: dict[tuple[int, int], tuple[int, int]] = {}
                for (t, i, b), n in zip(keys[:, new].T.tolist(), total.tolist(), strict=True):
                    if n < least[i] or found.get((t, i), (1,))[0] == 0:
                        continue
                    e = int(budget[i])
                    low_d = b * (e + 1) - int(size[i])
                    start = max(0, low_d - e)
                    part = text[begin[t] + start : min(begin[t + 1], begin[t] + max(0, low_d + 2 * (e + 1) + int(size[i]) + e))]
                    wanted = z[first[i] : first[i + 1]]
                    exact = part.tobytes().find(wanted.tobytes())
                    cost = 0 if exact >= 0 else edits(wanted, part, low_d - start, low_d + 2 * e + 1 - start)
                    if cost <= e and cost < found.get((t, i), (e + 1,))[0]:
                        found[t, i] = (cost, int(begin[t]) + (start + exact if exact >= 0 else max(0, low_d)))
                if found:
                    texts = [data[place[s] : place[min(s + int(size[i]), int(begin[t + 1])) - 1] + 1].tobytes().decode(errors="ignore") for (t, i), (_, s) in found.items()]
                    yield pa.RecordBatch.from_arrays(
                        [piece.column("key").take(pa.array([t for t, _ in found])), pa.array([items[i][0] for _, i in found]), pa.array([c for c, _ in found.values()], pa.int64()), pa.array(texts, pa.string())],
                        ["key", "item", "edits", "passage"],
                    )

    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", rate: float = 0.1) -> DataFrame:
    """Documents that hold a whole benchmark text, give or take edits of `rate` of its letters.

    Returns (doc_id, item_id, edits, passage), once for each document and benchmark row:
    the fewest edits found and about the matching text. Case, punctuation and white space
    don't count. Null texts match nothing, nor do benchmark texts of fewer than 8 letters.

    A text within e edits of an item of n letters shares n + 1 - q - qe of its q-grams, on
    diagonals no further apart than e. Bands with that many go on to the alignment; q is 8, or
    less for items of under 32 letters, where no 8-gram may be left. The
    benchmark is held in blocks of bounded size; each block is a pass over the documents.
    """
    rows = benchmark.select(F.col(item).alias("item"), F.col(text).cast("string").alias("t")).where("t is not null")
    blocks = -(-(rows.agg(F.sum(F.octet_length("t"))).first()[0] or 0) // BLOCK)
    own = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("_text")).where("_text is not null")
    kinds = dict(own.dtypes)["key"], dict(rows.dtypes)["item"]
    schema = f"key {kinds[0]}, item {kinds[1]}, edits long, passage string"
    out = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        items = [(r.item, r.t) for r in rows.where(F.pmod(F.xxhash64("t", "item"), F.lit(blocks)) == block).collect()]
        found = own.mapInArrow(_search(items, rate), schema)
        out = out.unionByName(found) if block else found
    return out.select(F.col("key").alias(key), F.col("item").alias(item), "edits", "passage")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in the documents."""
    return benchmark_matches(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
