"""Clean tables: typed rows of one raw log, with the per-log finishing steps.

Most logs need nothing beyond :func:`edupulse.sources.logs.clean`. Members
get their personal data masked, registrations a platform label.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupulse.functions import values as V
from edupulse.sources import specs as S
from edupulse.sources.logs import LogSpec, clean, rejects


def mask_members(df: DataFrame) -> DataFrame:
    """Name to first character + 'xx', phone to 137*****5451 form, password hidden.

    Email, QQ number and IP address stay as they are.
    """
    return df.withColumns(
        {
            "fullname": V.mask_name(F.col("fullname")),
            "phone": V.mask_phone(F.col("phone")),
            "password": V.mask_password(F.col("password")),
        }
    )


def label_reg_source(df: DataFrame) -> DataFrame:
    """Add ``regsourcename`` after ``regsource``: PC, Mobile, App, WeChat or other."""
    out = df.withColumn("regsourcename", V.reg_source_name(F.col("regsource")))
    order = []
    for c in df.columns:
        order.append(c)
        if c == "regsource":
            order.append("regsourcename")
    return out.select(*order)


_FINISH = {
    S.MEMBER.file: mask_members,
    S.MEMBER_REGTYPE.file: label_reg_source,
}


def clean_table(lines: DataFrame, spec: LogSpec) -> DataFrame:
    """The clean table of one log, from its raw lines."""
    out = clean(lines, spec)
    finish = _FINISH.get(spec.file)
    return finish(out) if finish else out


def rejected_lines(tables: dict[str, tuple[DataFrame, list[LogSpec]]]) -> DataFrame:
    """Every rejected line: ``source_table, line_no, file, line, reason``.

    ``tables`` has each line table's lines and the logs in it.
    """
    parts = [rejects(lines, specs).select(F.lit(table).alias("source_table"), "line_no", "file", "line", "reason") for table, (lines, specs) in tables.items()]
    return reduce(DataFrame.unionByName, parts)
