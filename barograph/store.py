"""A store of Parquet tables that only ever adds files.

Each table is an optional base path (an existing table, never modified)
plus a folder of appended parts under the store's root.  Readers see both.
Appends are safe for one writer at a time; two concurrent writers could both
insert the same new key.

Tables laid out by month can have whole months written anew, with corrected
values.  Each rewrite has a number, and appended rows carry the number of the
last rewrite before them.  A month then consists of its last finished rewrite and
what was appended since; until a rewrite has finished, readers see the month as it
was.  Nothing is deleted, so DataFrames read earlier keep their rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from barograph.schemas import TABLE_SCHEMAS
from barograph.session import is_written, join_path, partition_values
from barograph.sources.tables import read_table_or_none


ID_MARKS = "id_marks"
ID_MARKS_SCHEMA = StructType([StructField("table", StringType()), StructField("largest", LongType())])


MONTH_LAYOUT = [StructField("rewrite", IntegerType()), StructField("reading_month", StringType())]


def month_of(time: str = "reading_time") -> Column:
    """The UTC month of an instant, as yyyy-MM."""
    return F.date_format(time, "yyyy-MM")


def in_months(months: list[str], time: str = "reading_time") -> Column:
    """Whether an instant lies in one of the months, as ranges that Parquet statistics can use."""

    def within(month: str) -> Column:
        first = dt.datetime.strptime(month, "%Y-%m").replace(tzinfo=dt.timezone.utc)
        after = (first + dt.timedelta(days=31)).replace(day=1)
        return (F.col(time) >= F.lit(first)) & (F.col(time) < F.lit(after))

    return reduce(lambda a, b: a | b, map(within, months), F.lit(False))


class TableStore:
    """Tables read from ``base`` paths plus parts appended under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: dict[str, str] | None = None,
        schemas: dict | None = None,
    ):
        self.spark = spark
        self.root = root
        self.base = dict(base or {})
        self.schemas = {**TABLE_SCHEMAS, ID_MARKS: ID_MARKS_SCHEMA, **(schemas or {})}

    def ensure(self, name: str) -> None:
        """Create the table's appended folder as an empty typed table if it is absent."""
        if read_table_or_none(self.spark, self.appended_path(name), self.schemas[name]) is None:
            self.spark.createDataFrame([], self.schemas[name]).write.parquet(self.appended_path(name))

    def appended_path(self, name: str) -> str:
        return join_path(self.root, name)

    def rewritten_path(self, name: str) -> str:
        return join_path(self.root, f"{name}_rewritten")

    def rewrites(self, name: str) -> dict[str, int]:
        """The last finished rewrite of each month that was written anew."""
        path, last = self.rewritten_path(name), {}
        for number in sorted(map(int, partition_values(self.spark, path))):
            folder = join_path(path, f"rewrite={number}")
            if is_written(self.spark, folder):
                last |= dict.fromkeys(partition_values(self.spark, folder), number)
        return last

    def read(self, name: str) -> DataFrame:
        """The table as base rows plus appended rows, corrected months included, under its declared schema."""
        return self._read(name, with_base=True)

    def read_appended(self, name: str) -> DataFrame:
        """Only the rows written under the root; months written anew are there as a whole."""
        return self._read(name, with_base=False)

    def _read(self, name: str, with_base: bool) -> DataFrame:
        schema, rewrites = self.schemas[name], self.rewrites(name)
        base = read_table_or_none(self.spark, self.base[name], schema) if with_base and name in self.base else None
        if not rewrites:
            parts = [base, read_table_or_none(self.spark, self.appended_path(name), schema)]
        else:
            laid_out = StructType(schema.fields + MONTH_LAYOUT)
            pairs = [F.lit(x) for pair in rewrites.items() for x in pair]
            last = F.coalesce(F.try_element_at(F.create_map(*pairs), F.col("reading_month")), F.lit(0))
            added = read_table_or_none(self.spark, self.appended_path(name), laid_out)
            parts = [
                None if base is None else base.where(~in_months(list(rewrites))),
                None if added is None else added.where(F.col("rewrite") >= last),
                self.spark.read.schema(laid_out).parquet(self.rewritten_path(name)).where(F.col("rewrite") == last),
            ]
        parts = [part.select(schema.names) for part in parts if part is not None]
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], schema)

    def recorded_id(self, name: str) -> int | None:
        """The largest id recorded by :meth:`reserve_ids`, if any."""
        return self.read_appended(ID_MARKS).where(F.col("table") == name).agg(F.max("largest")).first()[0]

    def largest_id(self, name: str) -> int:
        """Largest id given to the table's rows so far, 0 if there are none.

        The table is scanned once in a store's life; later calls read what
        :meth:`reserve_ids` recorded.
        """
        marks = self.recorded_id(name)
        if marks is None:
            marks = self.read(name).agg(F.max("id")).first()[0] or 0
            self.reserve_ids(name, marks)
        return marks

    def reserve_ids(self, name: str, largest: int) -> None:
        """Record that ids up to ``largest`` are taken.

        Call it before appending the rows that use them: a run that stops in
        between leaves a gap, never a repeated id.
        """
        mark = self.spark.createDataFrame([(name, largest)], self.schemas[ID_MARKS])
        mark.coalesce(1).write.mode("append").parquet(self.appended_path(ID_MARKS))

    def append(self, name: str, rows: DataFrame, by_month: bool = False) -> None:
        """Append ``rows`` (cast to the table's schema) as new files.

        ``by_month`` puts the files in folders by the UTC month of
        ``reading_time`` (``reading_month=yyyy-MM``).  Small months share a task,
        and a large one is split by size over several tasks and files.  Rows are
        sorted by location and time, so filters on either skip row groups.
        """
        if by_month:
            last = max(self.rewrites(name).values(), default=0)
            self._write_months(name, rows, join_path(self.appended_path(name), f"rewrite={last}"))
        else:
            self._conform(name, rows).write.mode("append").parquet(self.appended_path(name))

    def rewrite_months(self, name: str, months: list[str], change: Callable[[DataFrame], DataFrame]) -> None:
        """Write the months of a table laid out by month anew, with ``change`` applied to their rows."""
        numbers = map(int, partition_values(self.spark, self.rewritten_path(name)))
        folder = join_path(self.rewritten_path(name), f"rewrite={max(numbers, default=0) + 1}")
        self._write_months(name, change(self.read(name).where(in_months(months))), folder)

    def _conform(self, name: str, rows: DataFrame) -> DataFrame:
        return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schemas[name].fields])

    def _write_months(self, name: str, rows: DataFrame, path: str) -> None:
        order = [c for c in ("reading_month", "location_id", "location_name", "reading_time") if c in ("reading_month", *self.schemas[name].names)]
        by_month = self._conform(name, rows).withColumn("reading_month", month_of()).hint("rebalance", "reading_month")
        by_month.sortWithinPartitions(*order).write.mode("append").partitionBy("reading_month").parquet(path)
