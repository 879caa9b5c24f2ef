"""The clean layer computed straight from the landing area.

Each function reads the raw lines of one log (``file`` filter pushed to the
Parquet scan) and returns its clean table. Jobs that persist the layers read
the saved tables instead; the named queries use these to work from the raw
input end to end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edupulse.operators.cleaning import clean_table
from edupulse.sources import specs as S
from edupulse.sources.logs import LogSpec
from edupulse.sources.raw import read_lines


def clean_from_landing(spark: SparkSession, base: str, spec: LogSpec) -> DataFrame:
    return clean_table(read_lines(spark, base, spec), spec)


class Landing:
    """Clean tables of one landing folder, by spec."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def clean(self, spec: LogSpec) -> DataFrame:
        return clean_from_landing(self.spark, self.base, spec)

    def member_inputs(self) -> tuple[DataFrame, ...]:
        """member, regtype, ad, website, payments, vip."""
        return tuple(
            self.clean(s)
            for s in (S.MEMBER, S.MEMBER_REGTYPE, S.BASE_AD, S.BASE_WEBSITE, S.MEMBER_PAYMENTS, S.VIP_LEVEL)
        )
