"""Raw batch logs: one JSON object per text line, cleaned into typed tables.

A :class:`LogSpec` declares, for one log file, the clean table it feeds, its
columns in output order, each column's type and the JSON key(s) it is read
from. :func:`clean` gives the accepted rows of a log, :func:`rejects` the
rejected lines of all logs in a table, as Spark expressions:

* a line is used only when it is exactly one JSON object (empty lines,
  ``null``, scalars, arrays, broken text and text after the object are rejected);
* every field is first extracted as text with a declared schema (never
  inferred), so ``"12"`` and ``12`` read alike;
* ints: missing or null give 0, other non-integer or out-of-range text
  rejects the line; text passes through untrimmed;
* scores are decimal(4,1), rounded half away from zero; a required score that
  is missing, empty, non-numeric or too large rejects the line.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edupulse.functions import values as V

INT = "int"
TEXT = "text"
SCORE = "score"  # decimal(4,1); missing, empty or bad rejects the line
SCORE_OR_ZERO = "score_or_zero"  # decimal(4,1); missing or null gives 0.0

_SPARK_TYPES = {
    INT: T.IntegerType(),
    TEXT: T.StringType(),
    SCORE: T.DecimalType(4, 1),
    SCORE_OR_ZERO: T.DecimalType(4, 1),
}


@dataclass(frozen=True)
class Col:
    name: str
    kind: str = TEXT
    keys: tuple[str, ...] = ()  # JSON keys to try in order; default is the name

    @property
    def json_keys(self) -> tuple[str, ...]:
        return self.keys or (self.name,)


@dataclass(frozen=True)
class LogSpec:
    file: str  # log file name in the landing area
    table: str  # clean table name
    columns: tuple[Col, ...]
    snapshot: bool = False  # snapshots have no dt and are replaced per dn
    extra_keys: tuple[str, ...] = field(default=())  # read, validated, not output

    @property
    def partition_cols(self) -> tuple[str, ...]:
        return ("dn",) if self.snapshot else ("dt", "dn")

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, _SPARK_TYPES[c.kind]) for c in self.columns])

    def json_schema(self) -> T.StructType:
        keys: list[str] = []
        for c in self.columns:
            for k in c.json_keys:
                if k not in keys:
                    keys.append(k)
        for k in self.extra_keys:
            if k not in keys:
                keys.append(k)
        return T.StructType([T.StructField(k, T.StringType()) for k in keys])


def cols(spec: str) -> tuple[Col, ...]:
    """Compact column list: ``"uid:int, name, score:score, domain<-webA|domain"``."""
    out = []
    for item in spec.split(","):
        item = item.strip()
        keys: tuple[str, ...] = ()
        if "<-" in item:
            item, src = item.split("<-")
            keys = tuple(src.split("|"))
        name, _, kind = item.partition(":")
        out.append(Col(name.strip(), kind.strip() or TEXT, keys))
    return tuple(out)


def _raw(j: Column, c: Col) -> Column:
    """The first present JSON key of a column, as text."""
    fields = [j.getField(k) for k in c.json_keys]
    return fields[0] if len(fields) == 1 else F.coalesce(*fields)


def _value_and_problem(j: Column, c: Col) -> tuple[Column, Column | None]:
    raw = _raw(j, c)
    if c.kind == INT:
        return V.int_or_zero(raw), V.bad_int(raw)
    if c.kind == SCORE:
        val = V.score(raw)
        return val, val.isNull()
    if c.kind == SCORE_OR_ZERO:
        val = V.score(raw)
        return F.coalesce(val, F.lit(0).cast("decimal(4,1)")), raw.isNotNull() & val.isNull()
    return raw, None


def parse_log(lines: DataFrame, spec: LogSpec) -> DataFrame:
    """Parse raw lines (column ``line``) into typed rows plus a ``reject_reason``, null for accepted rows."""
    parsed = V.with_json_object(lines, "line", spec.json_schema())
    jc = F.col("_j")
    values = []
    problems: list[tuple[str, Column]] = []
    for c in spec.columns:
        val, problem = _value_and_problem(jc, c)
        values.append(val.cast(_SPARK_TYPES[c.kind]).alias(c.name))
        if problem is not None:
            problems.append((f"bad {c.name}", problem))
    reason = F.when(jc.isNull(), F.lit("not a JSON object"))
    for label, problem in problems:
        reason = reason.when(problem, F.lit(label))
    return parsed.select(*values, reason.alias("reject_reason"))


def clean(lines: DataFrame, spec: LogSpec) -> DataFrame:
    """Accepted rows of one log, typed as the clean table."""
    parsed = parse_log(lines, spec)
    return V.rows_where(parsed, F.col("reject_reason").isNull()).drop("reject_reason")


def rejects(lines: DataFrame, specs: list[LogSpec]) -> DataFrame:
    """Rejected lines of several logs in one table, with their line number and a short reason.

    One scan and one parse serve all logs: a line is parsed with the keys of
    every log, and judged by the fields of its own.
    """
    keys = {k: None for spec in specs for k in spec.json_schema().names}
    layout = T.StructType([T.StructField(k, T.StringType()) for k in keys])
    parsed = V.with_json_object(lines, "line", layout)
    reason = F.when(F.col("_j").isNull(), F.lit("not a JSON object"))
    for spec in specs:
        own = F.when(F.lit(False), F.lit(""))
        for c in spec.columns:
            problem = _value_and_problem(F.col("_j"), c)[1]
            if problem is not None:
                own = own.when(problem, F.lit(f"bad {c.name}"))
        reason = reason.when(F.col("file") == spec.file, own)
    judged = parsed.select("line_no", "file", "line", reason.alias("reason"))
    return V.rows_where(judged, F.col("reason").isNotNull())
