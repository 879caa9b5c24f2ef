"""State functions over ranges: what a viewer has watched of a video, and which messages have been read.

Each builder returns a closure with every helper inside it, so Spark ships it
to the Python workers by value and they need nothing of this package.
"""

from __future__ import annotations


def progress_fold():
    """State function for ``applyInPandasWithState`` over buckets of (userid, cwareid, videoid).

    Spark's cost of a call is that of hundreds of plays, so a call takes a
    bucket of many keys. State, as JSON text: for each key the merged ranges,
    the sum of play seconds, and the plays that own a stretch of the video,
    each with its place in arrival order. A stretch
    belongs to the earliest play that covers it, also where that play is read
    in a later batch: ownership is worked out anew from the owners so far and
    the batch. A play that owns nothing can never gain anything, so it is
    forgotten, and there are never more owners than the video has seconds.
    Each call emits the absolute figures of the keys that have new plays;
    sums over 64 bits are null.
    """
    import json
    from bisect import bisect_left, bisect_right

    import pandas as pd

    def add_range(starts, ends, ps, pe):
        """Merge ``[ps, pe]`` into sorted, disjoint ranges; return how much of it is new."""
        lo, hi = bisect_left(ends, ps), bisect_right(starts, pe)
        covered = sum(max(0, min(e, pe) - max(s, ps)) for s, e in zip(starts[lo:hi], ends[lo:hi]))
        first, last = min([ps, *starts[lo : lo + 1]]) if lo < hi else ps, max([pe, *ends[hi - 1 : hi]]) if lo < hi else pe
        starts[lo:hi], ends[lo:hi] = [first], [last]
        return pe - ps - covered

    def figures(starts, ends, total, owners, plays):
        """One key's state after ``plays``, and its effective and completed seconds."""
        for arrived, partition, offset, ps, pe, ts, te in plays:
            wall = (te - ts) // 1000
            total += wall
            add_range(starts, ends, ps, pe)
            owners.append([arrived, partition, offset, ps, pe, wall])
        kept, effect, complete, seen_starts, seen_ends = [], 0, 0, [], []
        for play in sorted(owners):
            *_, ps, pe, wall = play
            new = add_range(seen_starts, seen_ends, ps, pe) if pe > ps else 0
            if new:
                kept.append(play)
                complete += new
                effect += wall * new // (pe - ps)
        return (starts, ends, total, kept), effect, complete

    def fold(_bucket, batches, state):
        known = {tuple(k): v for k, v in json.loads(state.get[0])} if state.exists else {}
        fresh = {}
        for plays in batches:
            names = ("userid", "cwareid", "videoid", "arrived", "partition", "offset", "ps", "pe", "ts", "te")
            for user, cware, video, *play in zip(*(plays[c].tolist() for c in names)):
                fresh.setdefault((user, cware, video), []).append(play)
        rows = []
        for key, plays in fresh.items():
            known[key], effect, complete = figures(*known.get(key, ([], [], 0, [])), plays)
            starts, ends, total, _ = known[key]
            rows.append((*key, total, effect, complete, ",".join(f"{s}-{e}" for s, e in zip(starts, ends))))
        state.update((json.dumps(list(known.items()), separators=(",", ":")),))
        columns = dict(zip(("userid", "cwareid", "videoid", "totaltime", "effecttime", "completetime", "play_interval"), zip(*rows)))
        sums = {c: pd.array([v if abs(v) < 2**63 else None for v in columns[c]], "Int64") for c in ("totaltime", "effecttime", "completetime")}
        yield pd.DataFrame(columns | sums)

    return fold


def unread_messages():
    """State function for ``applyInPandasWithState`` over parts of a topic: the messages whose offset was not read before.

    State: the offsets read so far as merged ranges. Offsets follow each
    other, so a part that was read without gaps is one range.
    """
    import numpy as np

    def fold(key, batches, state):
        starts, ends = (np.array(x, np.int64) for x in (state.get if state.exists else ([], [])))
        for batch in batches:
            batch = batch.drop_duplicates("offset")
            offset = batch["offset"].to_numpy(np.int64)
            at = np.searchsorted(starts, offset, "right") - 1
            fresh = (at < 0) | (offset > np.append(ends, 0)[at])
            yield batch[fresh].drop(columns="part", errors="ignore")
            first, last = np.append(starts, offset[fresh]), np.append(ends, offset[fresh])
            order = np.argsort(first)
            first, last = first[order], last[order]
            gap = np.flatnonzero(first[1:] > last[:-1] + 1)
            starts, ends = first[np.append(0, gap + 1)][: len(first)], last[np.append(gap, len(last) - 1)]
        state.update((starts.tolist(), ends.tolist()))

    return fold
