"""Language identification with a convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupulse.llm.words import pieces, text_bytes

#: Bytes in a window; filter widths, widest first; filters of each width.
WINDOW, WIDTHS, FILTERS = 256, (4, 3, 2), 16
#: Windows run through the network at once, few enough for the cache.
AT_ONCE = 32


class Network(NamedTuple):
    """`taps[j]` holds the weights of each byte value j places into the filters that are wide enough."""

    languages: list[str]
    taps: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Filter responses (window, position, filter); windows end in padding as wide as the widest filter needs."""
        n = windows.shape[1] - WIDTHS[0] + 1
        total = self.taps[0][windows[:, :n]]
        for j, tap in enumerate(self.taps[1:], 1):
            total[:, :, : tap.shape[1]] += tap[windows[:, j : j + n]]
        return total

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for k in range(0, len(windows), AT_ONCE):
            pooled = np.maximum(self.responses(windows[k : k + AT_ONCE]).max(1) + self.bias, 0)
            out[k : k + AT_ONCE] = _softmax(pooled @ self.out + self.out_bias)
        return out


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train(texts: list[str], languages: list[str], steps: int = 1500, batch: int = 96, rate: float = 0.01, seed: int = 5) -> Network:
    """Fit a network to labelled texts with Adam; each step sees random cuts of all lengths, each language equally often."""
    names = sorted(set(languages))
    data = [t.lower().encode() for t in texts]
    of = [np.flatnonzero(np.array(languages) == n) for n in names]
    rng = np.random.default_rng(seed)
    held = [sum(w > j for w in WIDTHS) * FILTERS for j in range(WIDTHS[0])]
    total = FILTERS * len(WIDTHS)
    params = [*(rng.normal(0, 0.1, (256, n)).astype(np.float32) for n in held), np.zeros(total, np.float32), rng.normal(0, 0.1, (total, len(names))).astype(np.float32), np.zeros(len(names), np.float32)]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, (steps if len(names) > 1 else 0) + 1):
        truth = rng.integers(0, len(names), batch)
        x = np.zeros((batch, WINDOW + WIDTHS[0] - 1), np.uint8)
        for row, label in enumerate(truth):
            text = data[rng.choice(of[label])]
            length = min(len(text), WINDOW, int(WINDOW * rng.random() ** 2) + 6)
            at = int(rng.integers(0, len(text) - length + 1))
            x[row, :length] = np.frombuffer(text[at : at + length], np.uint8)
        net = Network(names, params[:-3], *params[-3:])
        reply = net.responses(x)
        peak = reply.argmax(1)
        pooled = np.maximum(np.take_along_axis(reply, peak[:, None], 1)[:, 0] + net.bias, 0)
        error = _softmax(pooled @ net.out + net.out_bias)
        error[np.arange(batch), truth] -= 1
        error /= batch
        back = (error @ net.out.T) * (pooled > 0)
        slopes = []
        for j, tap in enumerate(net.taps):
            slope, n = np.zeros_like(tap), tap.shape[1]
            np.add.at(slope, (np.take_along_axis(x, peak[:, :n] + j, 1), np.arange(n)[None]), back[:, :n])
            slopes.append(slope)
        slopes += [back.sum(0), pooled.T @ error, error.sum(0)]
        pace = rate * min(1, 2 * (1 - step / (steps + 1)))
        for p, g, m, v in zip(params, slopes, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return Network(names, params[:-3], *params[-3:])


def fit(labelled: DataFrame, text: str = "text", language: str = "lang", per_language: int = 1000, length: int = 600) -> Network:
    """Train on a bounded sample: about `per_language` cuts of `length` characters for each language.

    Rows without a text or a language are left out; a language counts once it has one text.
    The driver holds the sample.
    """
    rows = labelled.select(F.col(text).alias("t"), F.col(language).alias("l")).where("l is not null and t rlike '\\\\p{L}'")
    # copies are chosen together, so the rate follows the number of different texts
    different = rows.select("l", F.xxhash64("t").alias("h")).distinct()
    shares = {r.l: per_language / r["count"] for r in different.groupBy("l").count().collect()}
    if not shares:
        return Network([], [], np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("l")]
    cut = F.substring("t", (F.pmod(F.hash("t"), F.greatest(F.length("t") - length, F.lit(0)) + 1) + 1).cast("int"), F.lit(length))
    chosen = F.pmod(F.xxhash64("t"), F.lit(1 << 30)) < share * (1 << 30)
    sample = rows.where(chosen).select("l", cut.alias("t")).distinct().orderBy("l", "t").collect()
    return train([r.t for r in sample], [r.l for r in sample])


def _predict(net: Network):
    """A function that adds (lang_pred, score) to batches with a _text; every byte of a text is in a window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "_text"):
                data, at = text_bytes(pc.utf8_lower(piece.column("_text")))
                size = np.diff(at)
                count = np.maximum(1, -(-size // WINDOW))
                first = np.concatenate([[0], np.cumsum(count)])
                flat = np.zeros(first[-1] * WINDOW, np.uint8)
                for k in range(len(size)):
                    flat[first[k] * WINDOW : first[k] * WINDOW + size[k]] = data[at[k] : at[k + 1]]
                windows = np.zeros((first[-1], WINDOW + WIDTHS[0] - 1), np.uint8)
                windows[:, :WINDOW] = flat.reshape(-1, WINDOW)
                filled = np.full(first[-1], WINDOW, np.float64)
                filled[first[1:] - 1] = np.maximum(size - (count - 1) * WINDOW, 1)
                chance = np.add.reduceat(net.probabilities(windows) * filled[:, None], first[:-1]) / np.add.reduceat(filled, first[:-1])[:, None]
                best = chance.argmax(1)
                score = np.clip(chance[np.arange(len(best)), best], 0, 1).astype(np.float64)
                columns = [piece.column("key"), piece.column("lettered"), pa.array([net.languages[b] for b in best], pa.string()), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "lettered", "lang_pred", "score"])

    return run


def identify(docs: DataFrame, net: Network, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Predict the language of each whole text: (key, lang_pred, score).

    The score is the mean probability over the text's windows, by length. A text that is
    null or has no letter gets `und` and 0, as all do where the network knows no language.
    """
    if not net.languages:
        return docs.select(F.col(key), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("lettered"), F.col(text).cast("string").alias("_text"))
    kind = rows.select("key", "lettered").schema.add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(_predict(net), kind).select(
        F.col("key").alias(key), F.when(F.col("lettered"), F.col("lang_pred")).otherwise("und").alias("lang_pred"), F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the fourth is marked as held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return identify(docs, fit(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
