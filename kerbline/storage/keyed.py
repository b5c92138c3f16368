"""Insert-only Parquet tables with unique keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.files import Folder
from kerbline.functions.times import utc_date
from kerbline.operators.joins import anti_join
from kerbline.operators.rows import create_empty_df
from kerbline.schemas import DATE, LOG_ORDER, LOG_RECORD_SCHEMA, STRING, columns
from kerbline.scratch import cached


class KeyedTable:
    """A Parquet table with a unique key. Supports only one writer at a time.

    Inserts are idempotent, so a partially failed write is repaired by retrying it.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ) -> None:
        self.folder = Folder(spark, path)
        self.schema = schema
        self.key = list(key)

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if nothing has been inserted yet."""
        if not self.folder.exists():
            return create_empty_df(self.folder.spark, self.schema)
        return self.folder.spark.read.schema(self.schema).parquet(self.folder.path)

    def insert_absent(self, df: DataFrame) -> None:
        """Append the rows whose key is not stored yet. Keys must be unique within ``df``."""
        df = df.select(*self.schema.names)
        if not self.folder.exists():
            self._append(df)
            return
        with cached(df):
            self._append(anti_join(df, self.key, self.candidates_for(df)))

    def candidates_for(self, df: DataFrame) -> DataFrame:
        """Read the stored rows that could match the keys in ``df``."""
        return self.read()

    def _append(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.folder.path)


class DailyTable(KeyedTable):
    """A keyed table partitioned by the UTC date of a timestamp that must be constant per key.

    Inserts scan only the partitions of the incoming rows, regardless of the table's history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        time: str,
        date: str,
    ) -> None:
        super().__init__(spark, path, columns(schema, **{date: DATE}), key)
        self.time = time
        self.date = date

    def insert_absent(self, df: DataFrame) -> None:
        super().insert_absent(df.withColumn(self.date, utc_date(self.time)))

    def candidates_for(self, df: DataFrame) -> DataFrame:
        return self.on_days_of(df, F.col(self.time))

    def on_days_of(self, df: DataFrame, *time_cols: Column) -> DataFrame:
        """Read the partitions for the UTC dates found in any of ``time_cols`` in ``df``."""
        if not self.folder.exists():
            return self.read()
        days_df = df.select(
            F.explode(F.array(*(F.unix_date(utc_date(time)) for time in time_cols)))
        )
        # Safe to collect: the number of distinct dates is bounded.
        dates = [
            F.date_from_unix_date(F.lit(day)) for (day,) in days_df.distinct().collect()
        ]
        return self.read().where(F.col(self.date).isin(dates))

    def _append(self, df: DataFrame) -> None:
        write_by_day(df, self.folder.path, self.date)


def write_by_day(df: DataFrame, path: str, date: str) -> None:
    """Append rows partitioned by date. Rebalancing avoids small files and splits skewed dates."""
    df.hint("rebalance", date).write.mode("append").partitionBy(date).parquet(path)


def record_table(spark: SparkSession, path: str, schema: StructType) -> DailyTable:
    """Return a table of per-record data, keyed by log position and partitioned by ``log_date``."""
    return DailyTable(spark, path, schema, LOG_ORDER, time="log_time", date="log_date")


def quarantine_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the table of rejected log records, with their raw payloads and rejection reasons."""
    return record_table(spark, path, columns(LOG_RECORD_SCHEMA, reason=STRING))
