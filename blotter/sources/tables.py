"""Loading the input tables.

Inputs are one Parquet dataset per table inside a folder.  Parquet keeps the
scan columnar, so Catalyst prunes unused columns and pushes filters into the
reader.  CSV exports can be read the same way with :func:`csv_scan`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def csv_scan(spark: SparkSession, path: str, schema=None, multi_line: bool = True) -> DataFrame:
    """Read a headed CSV file or folder of parts, every column as text.

    Quoted fields may span lines; leading and trailing spaces are kept, since
    a trailing space is part of an exported value.  Without ``multi_line`` no
    field may hold a line break, and large files are split over tasks; a record
    that a line break cuts then fails the read instead of coming back changed.
    """
    reader = (spark.read.option("header", True).option("multiLine", multi_line)
              .option("mode", "PERMISSIVE" if multi_line else "FAILFAST").option("escape", '"').option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def series_load(spark: SparkSession, path: str, date_col: str = "date",
                value_col: str = "value") -> DataFrame:
    """Read published daily series (headed CSV files of ISO dates and counts).

    The schema is given, so no inference pass runs; rows come back as
    ``source, label, date, value`` whatever the stored column names were.  A file
    ``<source>/<label>.csv`` names its series; ``path`` may be a pattern that
    matches many.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    place = F.split(F.col("_metadata.file_path"), "/")
    return raw.select(F.url_decode(F.element_at(place, -2)).alias("source"),
                      F.regexp_replace(F.url_decode(F.element_at(place, -1)), r"\.csv$", "").alias("label"),
                      F.to_date(F.col(date_col), "yyyy-MM-dd").alias("date"),
                      F.col(value_col).cast("bigint").alias("value"))
