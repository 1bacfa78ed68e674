"""Reading CSV files with inferred column types and parsed date columns."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from menuflow.schemas import FEED_SCHEMAS, FILE_FEEDS
from menuflow.sources.shared_files import exists, listing


def read_csv_inferred(spark: SparkSession, path: str, date_columns: Iterable[str] = (), date_format: str = "yyyy-MM-dd") -> DataFrame:
    """CSV files with a header, types inferred from the values, and the named columns as dates.

    Inference scans the data once more; use a declared schema for production feeds.
    Only full date-times count as timestamps, so a time of day stays text.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("dateFormat", date_format)
        .option("timestampFormat", f"{date_format} HH:mm:ss")
        .csv(path)
    )
    return parse_dates(df, date_columns, date_format)


def parse_dates(df: DataFrame, date_columns: Iterable[str], date_format: str = "yyyy-MM-dd") -> DataFrame:
    """The named columns as dates; text that is no date becomes null."""
    for name in date_columns:
        if not isinstance(df.schema[name].dataType, T.DateType):
            df = df.withColumn(name, F.try_to_timestamp(F.col(name).cast("string"), F.lit(date_format)).cast("date"))
    return df


def read_inbox_inferred(spark: SparkSession, inbox_dir: str) -> DataFrame:
    """All files of an inbox: ``feed``, and a struct column per feed with the types that its values suggest.

    A feed's files share one type per column, the narrowest that holds all their values. Headers
    are skipped, whatever they say. Feeds without a file have no column.
    """
    feeds = []
    for file_feed, feed in FILE_FEEDS.items():
        names = FEED_SCHEMAS[feed].fieldNames()
        if any(exists(spark, f"{folder.path}/{file_feed}.csv") for folder in listing(spark, inbox_dir)):
            rows = read_csv_inferred(spark, f"{inbox_dir}/*/{file_feed}.csv")
            rows = parse_dates(rows.toDF(*names[: len(rows.columns)]), [n for n in names if n.endswith("_date")])
            feeds.append(rows.select(F.lit(file_feed).alias("feed"), F.struct("*").alias(file_feed)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), feeds)
