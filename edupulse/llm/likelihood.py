"""Score documents by how well a network tells each word from the words on both sides."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupulse.llm.tables import saved
from edupulse.llm.words import Words, mix, pieces, words

#: Places of the words that a word is told from, and units between them and the answer.
AROUND, HIDDEN = (-2, -1, 1, 2), 24
#: Words scored at once or in a training step, few enough for the cache.
STEP = 512
#: Answers up to this size can go through exp() in single precision as they are.
SAFE = 60.0
#: Words that make up one in so many or more have their frequency at hand in every task; there can be no more of them than this.
COMMON = 1 << 18


class Model(NamedTuple):
    """`vocabulary` holds sorted word hashes. Word number 0 is any other word, the last number the end of a text.

    The last row of `out` is its bias.
    """

    vocabulary: np.ndarray
    context: np.ndarray
    bias: np.ndarray
    out: np.ndarray

    def number(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def hidden(self, numbers: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The units' values at each place, and a 1 for the bias of the answers."""
        total = self.context[0].take(numbers[at + AROUND[0]], 0) + self.bias
        for table, step in zip(self.context[1:], AROUND[1:], strict=True):
            total += table.take(numbers[at + step], 0)
        units = np.ones((len(at), HIDDEN + 1), np.float32)
        np.tanh(total, out=units[:, :HIDDEN])
        return units

    def answers(self, hidden: np.ndarray, room: np.ndarray) -> np.ndarray:
        """Logits of all words, written into `room`. Each place's are lowered by its highest where exp() might overflow."""
        logits = np.matmul(hidden, self.out, out=room[: len(hidden)])
        if np.abs(self.out).sum(0).max() > SAFE:
            logits -= logits.max(1, keepdims=True)
        return logits

    def log_chance(self, numbers: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Log-probability of the word at each place, given its neighbours and not itself."""
        out, room, one = np.empty(len(at)), np.empty((STEP, self.out.shape[1]), np.float32), np.ones(self.out.shape[1], np.float32)
        for k in range(0, len(at), STEP):
            some = at[k : k + STEP]
            logits = self.answers(self.hidden(numbers, some), room)
            own = logits[np.arange(len(some)), numbers[some]]
            out[k : k + STEP] = own - np.log(np.exp(logits, out=logits) @ one)
        return out


class Fitted(NamedTuple):
    """A trained network, and how the words that share its number 0 divide it.

    `common` holds the sorted hashes of the frequent ones and `share` the logarithm of each
    one's share; `others` is a table (word, share) of all the rest. `unseen` is the logarithm
    of the share of a word that was not in the corpus.
    """

    model: Model
    common: np.ndarray
    share: np.ndarray
    others: DataFrame
    unseen: float


def start(vocabulary: np.ndarray, seed: int = 11) -> Model:
    rng, n = np.random.default_rng(seed), len(vocabulary) + 1
    small = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    return Model(np.sort(vocabulary), small(len(AROUND), n + 1, HIDDEN), np.zeros(HIDDEN, np.float32), np.vstack([small(HIDDEN, n), np.zeros((1, n), np.float32)]))


def numbered(model: Model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers of all texts with ends around each, the places of the words, and where each text's begin among them."""
    w = words(texts)
    return *_placed(model, w), w.first


def _placed(model: Model, w: Words) -> tuple[np.ndarray, np.ndarray]:
    edge, count = AROUND[-1], len(w.first) - 1
    text = np.repeat(np.arange(count), np.diff(w.first))
    at = np.arange(len(w.hashes)) + (text + 1) * edge
    numbers = np.full(len(w.hashes) + (count + 1) * edge, len(model.vocabulary) + 1)
    numbers[at] = model.number(w.hashes)
    return numbers, at


def learn(model: Model, squares: list[np.ndarray], numbers: np.ndarray, at: np.ndarray, rate: float = 0.05) -> None:
    """Adagrad steps, in place, towards the words at the masked places."""
    room, one = np.empty((STEP, model.out.shape[1]), np.float32), np.ones(model.out.shape[1], np.float32)
    for k in range(0, len(at), STEP):
        some = at[k : k + STEP]
        hidden = model.hidden(numbers, some)
        # chances less the truth, both times their total, which is divided out where arrays are narrow
        error = np.exp(model.answers(hidden, room), out=room[: len(some)])
        total = error @ one
        error[np.arange(len(some)), numbers[some]] -= total
        scale = 1 / (total * len(some))[:, None]
        own = hidden[:, :HIDDEN]
        back = (error @ model.out[:HIDDEN].T) * scale * (1 - own * own)
        steps = [(model.bias, squares[1], slice(None), back.sum(0)), (model.out, squares[2], slice(None), (error.T @ (hidden * scale)).T)]
        for table, square, step in zip(model.context, squares[0], AROUND, strict=True):
            near = numbers[some + step]
            order = np.argsort(near, kind="stable")
            near = near[order]
            begin = np.flatnonzero(np.append(True, near[1:] != near[:-1]))
            steps.append((table, square, near[begin], np.add.reduceat(back.take(order, 0), begin)))
        for p, s, rows, g in steps:
            s[rows] += g * g
            p[rows] -= rate * g / np.sqrt(s[rows] + 1e-8)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "_text"):
            hashes, count = np.unique(words(piece.column("_text")).hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(count)], ["word", "n"])


def _train(model: Model, turns: int, turn: int):
    """A function that trains a copy of the model on a partition and returns it with its number of words.

    The place of a word in its text decides in which of the `turns` it is the one to tell, so that each is once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(model.vocabulary, *(p.copy() for p in model[1:]))
        squares, seen = [np.full_like(p, 1e-4) for p in own[1:]], 0
        for batch in batches:
            for piece in pieces(batch, "_text"):
                numbers, at, first = numbered(own, piece.column("_text"))
                place = (np.arange(len(at)) - np.repeat(first[:-1], np.diff(first))).astype(np.uint64)
                masked = at[mix(place) % np.uint64(turns) == turn]
                learn(own, squares, numbers, np.random.default_rng(turn).permutation(masked))
                seen += len(masked)
        if seen:
            flat = np.concatenate([p.ravel() for p in own[1:]])
            yield pa.RecordBatch.from_arrays([pa.array([seen], pa.int64()), pa.array([flat], pa.list_(pa.float32()))], ["seen", "weights"])

    return run


def fit(docs: DataFrame, text: str = "text", vocabulary: int = 255, turns: int = 2) -> Fitted:
    """Train on every word of all documents.

    Words are counted over the whole corpus; the `vocabulary` most frequent get an answer of
    their own and the rest share one, which is divided among them by their counts, each plus
    one, with one more for words not seen. In each turn every partition trains a copy of the
    network on its own texts, where it tells every `turns`-th word, about, and the copies are
    averaged by the words they told. After all turns, each word has been told once. The driver holds one network, whose size is fixed, and at most
    `COMMON` shares; the other words stay a table.
    """
    rows = docs.select(F.col(text).cast("string").alias("_text")).where("_text is not null")
    counts = saved(rows.mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    known = [r.word for r in counts.orderBy(F.desc("n"), "word").limit(vocabulary).collect()]
    model = start(np.array(known, np.int64).view(np.uint64))
    for turn in range(turns):
        copies = rows.mapInArrow(_train(model, turns, turn), "seen long, weights array<float>").select("seen", F.posexplode("weights").alias("place", "weight"))
        mean = copies.groupBy("place").agg((F.sum(F.col("seen") * F.col("weight")) / F.sum("seen")).cast("float").alias("weight")).toArrow()
        if mean.num_rows:
            flat = np.empty(mean.num_rows, np.float32)
            flat[mean.column("place").to_numpy()] = mean.column("weight").to_numpy()
            ends = np.cumsum([p.size for p in model[1:]])
            model = Model(model.vocabulary, *(x.reshape(p.shape) for x, p in zip(np.split(flat, ends[:-1]), model[1:], strict=True)))
    rare = counts.where(~F.col("word").isin(known))
    size = counts.agg(F.sum("n")).first()[0] or 0
    places, different = rare.agg(F.sum("n"), F.count("n")).first()
    unseen = -float(np.log((places or 0) + different + 1))
    rare = rare.select("word", "n", (F.log(F.col("n") + 1) + unseen).alias("share"))
    frequent = F.col("n") >= size / COMMON
    common = rare.where(frequent).select("word", "share").toArrow()
    hashes, share = common.column("word").to_numpy().view(np.uint64), common.column("share").to_numpy()
    order = np.argsort(hashes)
    return Fitted(model, hashes[order], share[order], rare.where(~frequent).select("word", "share"), unseen)


def score(docs: DataFrame, fitted: Fitted, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pseudo-log-likelihood of every whole text: (key, n_words, log_likelihood, per_word).

    Each word is predicted from two on either side, and the logarithms are summed. A word
    without an answer of its own has the chance of the shared one times its share of it. A
    text that is null or has no words has 0 words, a sum of 0 and no mean.
    """
    model, common, share, others, unseen = fitted
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).cast("string").alias("_text"))
    kind = rows.select("row", "key").schema.add("n_words", "long").add("log_likelihood", "double").add("word", "long").add("open", "boolean")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each text, and one for each word whose share is still to be looked up."""
        for batch in batches:
            for piece in pieces(batch, "_text"):
                w = words(piece.column("_text"))
                numbers, at = _placed(model, w)
                chance = model.log_chance(numbers, at)
                rare = np.flatnonzero(numbers[at] == 0)
                if len(common):
                    place = np.minimum(np.searchsorted(common, w.hashes[rare]), len(common) - 1)
                    known = common[place] == w.hashes[rare]
                    chance[rare[known]] += share[place[known]]
                    rare = rare[~known]
                total = np.concatenate([[0.0], np.cumsum(chance)])
                row, n = piece.column("row"), len(rare)
                # the texts' own rows match no word; their numbers only spread them
                columns = [row, piece.column("key"), pa.array(np.diff(w.first)), pa.array(total[w.first[1:]] - total[w.first[:-1]]), row, pa.array(np.zeros(piece.num_rows, bool))]
                yield pa.RecordBatch.from_arrays(columns, kind.names)
                text_row = row.to_numpy()[np.searchsorted(w.first, rare, "right") - 1]
                columns = [pa.array(text_row), pa.nulls(n, piece.column("key").type), pa.array(np.zeros(n, np.int64)), pa.array(np.zeros(n)), pa.array(w.hashes[rare].view(np.int64)), pa.array(np.ones(n, bool))]
                yield pa.RecordBatch.from_arrays(columns, kind.names)

    scored = rows.mapInArrow(run, kind).join(others.withColumn("open", F.lit(True)), ["word", "open"], "left")
    chance = F.col("log_likelihood") + F.when(F.col("open"), F.coalesce("share", F.lit(unseen))).otherwise(0.0)
    whole = scored.groupBy("row").agg(F.first("key", ignorenulls=True).alias(key), F.sum("n_words").alias("n_words"), F.sum(chance).alias("log_likelihood"))
    return whole.select(key, "n_words", "log_likelihood", F.try_divide("log_likelihood", "n_words").alias("per_word"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-log-likelihood of every document under a network trained on all of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score(docs, fit(docs))
