"""Find where a text repeats itself over and over, and shorten such stretches to their first period."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from edupulse.llm.words import VISIBLE, pieces, text_bytes, words

#: A run holds its period so many times, and has so many words at least.
TIMES, SHORTEST = 4, 6


def _ranked(key: np.ndarray, then: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by both keys, and whether each row in that order differs from the one before."""
    order = np.lexsort((then, key))
    key, then = key[order], then[order]
    return order, np.append(True, (key[1:] != key[:-1]) | (then[1:] != then[:-1]))[: len(order)]


def common_prefixes(word: np.ndarray, text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours among each text's sorted suffixes that share `least` words or more: (place, next place, words shared).

    Suffixes are sorted by prefix doubling: ranks by 1, 2, 4, ... words. Only suffixes whose
    words so far occur again in the same text are sorted further.
    """
    count = len(word)
    open_, fresh = _ranked(text, word)
    rank = np.zeros(count + 1, np.int64)
    start = np.maximum.accumulate(np.where(fresh, np.arange(count), 0))
    rank[open_] = start
    rank[count] = -1
    last = np.append(text[1:] != text[:-1], True)[:count]  # the last word of each text
    ends = np.flatnonzero(last)[np.cumsum(np.append(0, last[:-1]))] + 1 if count else np.zeros(0, np.int64)
    order, levels, width = open_.copy(), [rank.copy()], 1
    while True:
        # groups of one are in their final place
        size = np.diff(np.append(np.flatnonzero(fresh), len(open_)))
        keep = np.repeat(size > 1, size)
        open_, place = open_[keep], rank[open_[keep]]
        if not len(open_):
            break
        follower = np.where(open_ + width < ends[open_], rank[np.minimum(open_ + width, count)], -1)
        by, fresh = _ranked(place, follower)
        open_, place = open_[by], place[by]
        # a group of the last step begins at its rank; its members are dealt anew from there
        begin = np.append(True, place[1:] != place[:-1])
        at = place + np.arange(len(open_)) - np.maximum.accumulate(np.where(begin, np.arange(len(open_)), 0))
        order[at] = open_
        rank[open_] = at[np.maximum.accumulate(np.where(fresh, np.arange(len(open_)), 0))]
        levels.append(rank.copy())
        width *= 2
    a, b = order[:-1], order[1:]
    near = levels[min(len(levels) - 1, least.bit_length() - 1)]
    both = near[a] == near[b]
    a, b = a[both], b[both]
    shared = np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        inside = (a + shared < ends[a]) & (b + shared < ends[b])
        same = inside & (levels[level][np.minimum(a + shared, count)] == levels[level][np.minimum(b + shared, count)])
        shared[same] += 1 << level
    enough = shared >= least
    return a[enough], b[enough], shared[enough]


def seeds(a: list[int], b: list[int], shared: list[int]) -> Iterator[tuple[int, int, int]]:
    """(place, period, end) of periodic stretches, from neighbouring suffixes of one text with the words they share.

    Suffixes are united by decreasing number of shared words. Each class keeps its places in
    order, and the smaller class joins the larger. Two places that become neighbours there and
    lie no further apart than the words they share begin a stretch with that period.
    """
    parent: dict[int, int] = {}
    places: dict[int, list[int]] = {}
    for k in sorted(range(len(shared)), key=lambda k: -shared[k]):
        roots = []
        for x in (a[k], b[k]):
            if x not in parent:
                parent[x], places[x] = x, [x]
            while parent[x] != x:
                parent[x] = x = parent[parent[x]]
            roots.append(x)
        large, small = roots if len(places[roots[0]]) >= len(places[roots[1]]) else roots[::-1]
        parent[small] = large
        held, joining, words_shared = places[large], places.pop(small), shared[k]
        before = -1
        for n, x in enumerate(joining):
            at = bisect_left(held, x)
            if at and held[at - 1] != before and x - held[at - 1] <= words_shared:
                yield held[at - 1], x - held[at - 1], x + words_shared
            if at < len(held) and held[at] - x <= words_shared and (n + 1 == len(joining) or joining[n + 1] > held[at]):
                yield x, held[at] - x, held[at] + words_shared
            held.insert(at, x)
            before = x


def _runs(word: np.ndarray, first: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
    """Runs (start, length, period) by text, ordered by start and period."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    a, b, shared = common_prefixes(word, text, SHORTEST - 1)
    order = np.argsort(text[a], kind="stable")
    a, b, shared = a[order], b[order], shared[order]
    cuts = np.append(np.flatnonzero(np.append(True, np.diff(text[a]) > 0)[: len(a)]), len(a))
    found = {}
    for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
        own = text[a[begin]]
        least: dict[tuple[int, int], int] = {}
        for place, period, stop in seeds(a[begin:end].tolist(), b[begin:end].tolist(), shared[begin:end].tolist()):
            least[period, stop] = min(place, least.get((period, stop), place))
        runs = sorted((start - int(first[own]), stop - start, period) for (period, stop), start in least.items() if stop - start >= max(SHORTEST, TIMES * period))
        if runs:
            found[int(own)] = sorted(runs, key=lambda r: (r[0], r[2]))
    return found


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "_text"):
            texts = piece.column("_text")
            w = words(texts, lower=False, letters=VISIBLE)
            found = _runs(w.hashes, w.first)
            dropped = np.zeros(len(w.hashes) + 1, np.int64)
            for text, runs in found.items():
                for start, length, period in runs:
                    dropped[w.first[text] + start + period] += 1
                    dropped[w.first[text] + start + length] -= 1
            kept = np.flatnonzero(np.cumsum(dropped)[:-1] == 0)
            # every kept word stays with the one byte after it, which becomes a space unless the text ends
            data, at = text_bytes(texts)
            edge = np.zeros(len(data) + 2, np.int8)
            edge[w.start[kept]] += 1
            edge[w.end[kept]] -= 1
            stays = np.cumsum(edge[:-1]).astype(bool)
            text = np.searchsorted(w.first, kept, "right") - 1
            spaces = w.end[kept[:-1]][text[1:] == text[:-1]]
            stays[spaces] = True
            data = np.append(data, np.uint8(32))
            data[spaces] = 32
            left, ends = data[stays].tobytes(), np.append(0, np.cumsum(stays))[at].tolist()
            rows = []
            for k in range(piece.num_rows):
                runs = found.get(k, [])
                longest = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None,) * 3)
                listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
                rows.append((len(runs), *longest, longest[1] and 1000 * longest[1] // longest[2], sha256(listed.encode()).hexdigest(), left[ends[k] : ends[k + 1]].decode()))
            columns = zip(*rows, strict=True)
            kinds = [*[pa.int64()] * 5, pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([piece.column("_key"), *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))], [f.split()[0] for f in ["_key", *_COLUMNS]])


_COLUMNS = ["n_runs long", "start long", "length long", "period long", "exponent_milli long", "runs_sha256 string", "collapsed string"]


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Stretches of each text that repeat one period of words four times or more, and the text without the repeats.

    Returns (key, n_runs, start, length, period, exponent_milli, runs_sha256, collapsed). A run
    is a stretch of six words or more that holds its smallest period at least four times and
    cannot be made longer. Words are what white space separates, counted from 0. `start`,
    `length` and `period` describe the longest run (ties: the first, then the smallest period),
    `exponent_milli` is a thousand times its length by its period, rounded down; all four are
    null without runs. `runs_sha256` is the digest of the lines `start,length,period` of all runs.
    `collapsed` holds the words that lie in no run beyond its first period, with single spaces;
    a null text counts as empty. Texts are independent of each other; repeated rows each give one.
    """
    kind = dict(docs.dtypes)[key]
    rows = docs.selectExpr(f"`{key}` as _key", f"cast(`{text}` as string) as _text")
    return rows.mapInArrow(_digests, ", ".join([f"_key {kind}", *_COLUMNS])).withColumnRenamed("_key", key)
