"""Export of the daily reports into a relational database.

For each report exported, the target first loses all its rows of the days
exported, then receives the report's rows with their real column types;
exporting twice changes nothing.

:class:`JdbcTarget` does this against a database over JDBC: executors write
a staging table in parallel, then one transaction deletes and inserts. No
database driver ships with this package, so only its statements are tested.
:class:`ParquetTarget` gives the same semantics on files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edupulse.sources.warehouse import Warehouse, path_exists


# What a report's text writes for characters that would end a value or a row; a backslash itself is doubled.
ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r"}
NULL = "\\N"


def report_text(report: DataFrame) -> DataFrame:
    """Each row as tab-separated text (``value``), with its ``dt`` and ``dn``; :func:`read_report_text` reads it back whole."""

    def written(column: str) -> Column:
        text = F.replace(F.col(column).cast("string"), F.lit("\\"), F.lit("\\\\"))
        for character, escape in ESCAPES.items():
            text = F.replace(text, F.lit(character), F.lit(escape))
        return F.coalesce(text, F.lit(NULL))

    return report.select(F.concat_ws("\t", *(written(c) for c in report.columns if c not in ("dt", "dn"))).alias("value"), "dt", "dn")


def read_report_text(spark: SparkSession, path: str, schema: T.StructType, dt: str, dn: str) -> DataFrame:
    """One day and site of a report kept as tab-separated UTF-8 text, with ``dt`` and ``dn`` added; no rows where there is no text.

    ``path`` is the report's text folder (partitioned ``dt=.../dn=...``);
    ``schema`` lists the report's columns without ``dt`` and ``dn``.
    """
    part = f"{path.rstrip('/')}/dt={dt}/dn={dn}"
    lines = spark.read.option("lineSep", "\n").text(part) if path_exists(spark, part) else spark.createDataFrame([], "value string")

    def unescaped(text: Column) -> Column:
        for character, escape in ESCAPES.items():
            text = F.replace(text, F.lit(escape), F.lit(character))
        return text

    def value(n: int, field: T.StructField) -> Column:
        text = F.get(F.split("value", "\t", -1), F.lit(n))
        # doubled backslashes are set apart first, as what follows one is no escape
        whole = F.array_join(F.transform(F.split(text, r"\\\\", -1), unescaped), "\\")
        return F.when(text != NULL, whole).try_cast(field.dataType).alias(field.name)

    return lines.select(*(value(n, f) for n, f in enumerate(schema.fields)), F.lit(dt).alias("dt"), F.lit(dn).alias("dn"))


class ParquetTarget:
    """Report tables as Parquet partitioned by (dt, dn); a write replaces whole days."""

    def __init__(self, spark: SparkSession, root: str):
        self.tables = Warehouse(spark, root)

    def replace(self, table: str, df: DataFrame, days: list[str] | None = None) -> None:
        self.tables.replace_days(df, table, days)

    def row_counts(self, tables: list[str]) -> DataFrame:
        return _row_counts({t: self.tables.read(t) for t in tables})


def _row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [
        df.groupBy("dt", "dn").agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "dt", "dn", "row_count")
        for t, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def replace_statements(table: str, stage: str, columns: list[str], days: list[str] | None) -> list[str]:
    """Delete the exported days (all rows without days), then insert the staged rows."""
    own = "" if days is None else f" WHERE dt IS NULL OR dt IN ({', '.join(map(_text, days))})" if days else " WHERE dt IS NULL"
    names = ", ".join(columns)
    return [f"DELETE FROM {table}{own}", f"INSERT INTO {table} ({names}) SELECT {names} FROM {stage}"]


def upsert_statements(table: str, stage: str, columns: list[str], keys: list[str]) -> list[str]:
    """Delete the rows whose keys were staged, null matching null, then insert the staged rows."""
    same = " AND ".join(f"({table}.{k} = s.{k} OR ({table}.{k} IS NULL AND s.{k} IS NULL))" for k in keys)
    names = ", ".join(columns)
    return [f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {stage} s WHERE {same})", f"INSERT INTO {table} ({names}) SELECT {names} FROM {stage}"]


class JdbcTarget:
    """A relational database reached over JDBC (delete by dt and dn, then insert)."""

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str], batchsize: int = 5000):
        self.spark = spark
        self.url = url
        self.properties = dict(properties)
        self.batchsize = batchsize

    def _stage(self, table: str, df: DataFrame) -> str:
        """Executors write the rows to a table beside the target, in parallel."""
        stage = f"{table}_stage"
        df.write.option("batchsize", self.batchsize).jdbc(self.url, stage, mode="overwrite", properties=self.properties)
        return stage

    def replace(self, table: str, df: DataFrame, days: list[str] | None = None) -> None:
        """Replace the given days, or all rows, in one transaction: a failed export leaves the old rows."""
        self._execute(replace_statements(table, self._stage(table, df), df.columns, days))

    def upsert(self, table: str, df: DataFrame, keys: list[str]) -> None:
        """Insert or replace rows by key in one transaction; for sinks that write absolute values."""
        self._execute(upsert_statements(table, self._stage(table, df), df.columns, keys))

    def replace_whole(self, table: str, df: DataFrame) -> None:
        """Replace a small table's rows (truncate, then insert)."""
        df.write.option("truncate", "true").option("batchsize", self.batchsize).jdbc(
            self.url, table, mode="overwrite", properties=self.properties
        )

    def _execute(self, statements: list[str]) -> None:
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            if k != "driver":
                props.setProperty(k, v)
        if "driver" in self.properties:
            jvm.java.lang.Class.forName(self.properties["driver"])
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            for sql in statements:
                stmt.executeUpdate(sql)
            conn.commit()
        finally:
            conn.close()

    def row_counts(self, tables: list[str]) -> DataFrame:
        return _row_counts({t: self.spark.read.jdbc(self.url, t, properties=self.properties) for t in tables})


def export_reports(reports: dict[str, DataFrame], target, days: list[str] | None = None) -> None:
    """Export each report into ``target``, replacing the given days (or everything)."""
    for name, df in reports.items():
        if days is not None:
            df = df.where(F.col("dt").isin(days) | F.col("dt").isNull())
        target.replace(name, df, days)
