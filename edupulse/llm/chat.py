"""Format conversations with any chat template, and find each turn in what it renders."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupulse.llm.tables import runs

Message = tuple[str, str]
Template = Callable[[list[Message]], str]

FORMATTED = (
    "conv_id {key}, n_turns long, formatted string, turns array<struct<start:long,end:long>>, loss array<struct<start:long,end:long>>, rewritten_at long"
)


def escape(text: str) -> str:
    """Mark every `<|` (and marked ones once more) so that no text holds a control string."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def marked_turns(messages: list[Message]) -> str:
    """The default template: each turn between `<|im_start|>` with its role and `<|im_end|>`."""
    return "".join(f"<|im_start|>{escape(role).replace('\\', '\\\\').replace('\n', '\\n')}\n{escape(text)}<|im_end|>\n" for role, text in messages)


def read_turns(formatted: str) -> list[Message]:
    """The messages that `marked_turns` was given."""
    found = re.findall(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", formatted, re.S)
    return [(unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)), unescape(text)) for role, text in found]


def _shared(one: str, two: str) -> int:
    """Length of the common beginning, found by halving."""
    low, high = 0, min(len(one), len(two))
    while low < high:
        middle = (low + high + 1) // 2
        if one[low:middle] == two[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _body(template: Template, before: list[Message], role: str, whole: str) -> tuple[int, int]:
    """Where the text of the last turn stands in `whole`: what two renderings with different texts have in common surrounds it."""
    one, two = (template([*before, (role, probe)]) for probe in ("a", "b"))
    return _shared(one, two), len(whole) - _shared(one[::-1], two[::-1])


def locate(template: Template, messages: list[Message], learn: str = "assistant") -> tuple[str, list[tuple[int, int]], list[tuple[int, int]], int | None]:
    """Render ever longer beginnings of a conversation and compare each output with the one before.

    Returns the whole output, the span that each turn added, the spans of the texts of role
    `learn` (the loss mask), and the first turn whose rendering changed earlier output. In
    that case no span can be trusted and both lists are empty.
    """
    before, turns, loss = template([]), [], []
    for k, (role, _) in enumerate(messages):
        now = template(messages[: k + 1])
        if not now.startswith(before):
            return template(messages), [], [], k
        turns.append((len(before), len(now)))
        if role == learn:
            loss.append(_body(template, messages[:k], role, now))
        before = now
    return before, turns, loss, None


def format_conversations(rows: DataFrame, template: Template = marked_turns, learn: str = "assistant", key: str = "conv_id") -> DataFrame:
    """One row for each conversation: its formatted text, the span of each turn, and the loss mask.

    `rows` has a row for each turn (key, turn, role, text). Turns stand in order of their
    number, null first; rows with the same number by role and text, and repeated rows are
    turns of their own. A null role or text is empty. Rows without a conversation id belong
    to none and are left out. Spans count code points of `formatted`. `rewritten_at` is null
    unless the template changes what it rendered for earlier turns.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = None
        for group in runs(batches, "conv_id"):
            messages = list(zip(group.column("role").to_pylist(), group.column("text").to_pylist(), strict=True))
            whole, turns, loss, rewritten = locate(template, messages, learn)
            spans = [[{"start": s, "end": e} for s, e in x] for x in (turns, loss)]
            row = [group.column("conv_id")[0].as_py(), len(messages), whole, *spans, rewritten]
            names = names or pa.schema([("conv_id", group.schema.field("conv_id").type), ("n_turns", pa.int64()), ("formatted", pa.string()), *((n, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))) for n in ("turns", "loss")), ("rewritten_at", pa.int64())])
            yield pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(row, names, strict=True)], schema=names)

    order = ["conv_id", "turn", "role", "text"]
    turns = rows.select(F.col(key).alias("conv_id"), F.col("turn").alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    turns = turns.where("conv_id is not null").repartition("conv_id").sortWithinPartitions(*order)
    return turns.mapInArrow(run, FORMATTED.format(key=dict(turns.dtypes)["conv_id"]))


def digests(formatted: DataFrame) -> DataFrame:
    """Lengths and hashes of what can be read back from each formatted conversation: its turns, and the texts under the loss mask."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, loss in zip(batch.column("formatted").to_pylist(), batch.column("loss").to_pylist(), strict=True):
                turns = read_turns(text)
                learnt = "".join(unescape(text[s["start"] : s["end"]]) for s in loss)
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                out.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learnt), hashlib.sha256(learnt.encode()).hexdigest(), len(text)))
            columns = list(zip(*out, strict=True)) or [[]] * 5
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            )

    kind = dict(formatted.dtypes)["conv_id"]
    return formatted.select("conv_id", "formatted", "loss").mapInArrow(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
