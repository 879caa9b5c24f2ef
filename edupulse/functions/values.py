"""Typed readers for text values and small derived labels.

Raw JSON fields are first extracted as text (a JSON number keeps its digits),
then converted here with ``try_cast`` so that a bad value never raises, and
with an explicit validity flag so that the caller can quarantine the line.
Functions return Spark columns or DataFrames; nothing runs in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# \z is the very end of the text; $ would also match before a final line break.
INTEGER_TEXT = r"^-?[0-9]+\z"


#: Only what the JSON standard allows.
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "_text_length"


def with_json_object(df: DataFrame, text: str, layout: T.StructType, name: str = "_j") -> DataFrame:
    """``df`` with the fields of the JSON object in column ``text`` as ``name``; null unless the whole text is exactly one object.

    The JSON functions stop reading after the first value. The text is therefore
    read as the first of two items of an array. The second, which holds the
    text's length, is found only if nothing but the object comes before it.
    Each text is parsed once.
    """
    items = T.ArrayType(T.StructType([*layout.fields, T.StructField(_END, T.StringType())]))
    length = F.length(text).cast("string")
    wrapped = F.concat(F.lit("["), F.col(text), F.lit(f',{{"{_END}":'), length, F.lit("}]"))
    read = df.withColumn("_items", F.from_json(wrapped, items, _STRICT_JSON))
    whole = (F.size("_items") == 2) & (F.get("_items", F.lit(1))[_END] == length)
    return read.withColumn(name, F.when(whole, F.get("_items", F.lit(0)))).drop("_items")


def rows_where(df, condition: Column):
    """Rows of ``df`` where ``condition`` holds, without pushing the test below ``df``'s projection.

    A plain ``where`` over parsed columns is pushed beneath the projection
    that parses the JSON, and the optimizer then repeats the parse once per
    field the predicate reads. Emitting each kept row through a generator
    keeps the parse a single evaluation per line.
    """
    packed = F.when(condition, F.array(F.struct(*[F.col(c) for c in df.columns])))
    return df.select(F.explode(packed).alias("_kept")).select("_kept.*")


def int_or_zero(text: Column) -> Column:
    """32-bit integer from integer text; missing or null gives 0, anything else null."""
    return F.when(text.isNull(), F.lit(0)).otherwise(
        F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))
    )


def bad_int(text: Column) -> Column:
    """True when a present value is not integer text within 32 bits."""
    return text.isNotNull() & (~text.rlike(INTEGER_TEXT) | text.try_cast("int").isNull())


def long_or_zero(text: Column) -> Column:
    """64-bit integer from integer text; missing gives 0, anything else null."""
    return F.when(text.isNull(), F.lit(0).cast("bigint")).otherwise(
        F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))
    )


def bad_long(text: Column) -> Column:
    """True when a present value is not integer text within 64 bits."""
    return text.isNotNull() & (~text.rlike(INTEGER_TEXT) | text.try_cast("bigint").isNull())


def strict_int(text: Column) -> Column:
    """32-bit integer when the text is integer text, else null (null stays null)."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def score(text: Column, precision: int = 4, scale: int = 1) -> Column:
    """Decimal rounded half away from zero; null when empty, not numeric or too large."""
    return F.trim(text).try_cast(f"decimal({precision},{scale})")


def money(text: Column) -> Column:
    """Payment amount as decimal(18,4); null when empty or not numeric."""
    return F.trim(text).try_cast("decimal(18,4)")


def mask_name(name: Column) -> Column:
    """First character followed by 'xx'; null or empty names give null."""
    return F.when(name.isNull() | (F.length(name) == 0), F.lit(None).cast("string")).otherwise(
        F.concat(F.substring(name, 1, 1), F.lit("xx"))
    )


def mask_phone(phone: Column) -> Column:
    """Characters 1-3, five stars, characters 8-11; shorter than 11 gives null."""
    return F.when(phone.isNull() | (F.length(phone) < 11), F.lit(None).cast("string")).otherwise(
        F.concat(F.substring(phone, 1, 3), F.lit("*****"), F.substring(phone, 8, 4))
    )


def mask_password(_password: Column) -> Column:
    """Passwords are never kept."""
    return F.lit("******")


# Registration platform names of the member logs, by regsource code.
REG_SOURCE_NAMES = {"1": "PC", "2": "Mobile", "3": "App", "4": "WeChat"}


def reg_source_name(code: Column) -> Column:
    """Platform name for a regsource code; anything else, null included, is 'other'."""
    expr = F.when(F.lit(False), F.lit(None))
    for key, label in REG_SOURCE_NAMES.items():
        expr = expr.when(code == key, F.lit(label))
    return expr.otherwise(F.lit("other"))


def strip_trailing_tabs(value: Column) -> Column:
    """Drop trailing tab characters, as a JVM string split on tabs does."""
    return F.regexp_replace(value, r"\t+\z", "")


def ratio_half_away(num: Column, den: Column, scale: int, precision: int) -> Column:
    """Exact num / den rounded half away from zero to ``scale`` places.

    ``num`` and ``den`` are integer-valued columns and ``den`` is positive.
    The quotient is formed in integer arithmetic, so no intermediate rounding
    (binary or decimal) can move a value across a rounding boundary.
    Null when ``den`` is 0 or null, or when the result needs more than ``precision`` digits.
    """
    factor = 10**scale
    n = num.cast("bigint") * F.lit(2 * factor)
    d = den.cast("bigint")
    steps = F.signum(n).cast("bigint") * int_div(F.abs(n) + d, d * 2)
    return F.when(d > 0, (steps.cast("decimal(38,0)") / F.lit(factor)).try_cast(f"decimal({precision},{scale})"))


def int_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative bigint columns, without floating point."""
    exact_multiple = (a - F.pmod(a, b)).cast("decimal(38,0)")
    return (exact_multiple / b.cast("decimal(38,0)")).cast("bigint")
