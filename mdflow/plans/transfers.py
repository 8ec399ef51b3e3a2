"""Transfer log rows for landed files: size, line count and transfer time.

The plain form stamps every file with a given transfer time or, without one,
its modified time. The daily form reads only folders named by the minute
(``YYYYMMDDhh24mi``), of one day or all, and takes the transfer time from the
folder's name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdflow.functions.dates import parse_timestamp
from mdflow.sources.files import file_text, line_count


def transfer_rows(files: DataFrame, transfer_date: dt.datetime | None = None) -> DataFrame:
    """(file_id, directory, file_name, file_size_bytes, num_of_recs, transfer_date) per file row."""
    stamp = F.lit(transfer_date).cast("timestamp_ntz") if transfer_date else F.col("modified_ts")
    return files.select(
        "file_id", "directory", "file_name", F.length("content").cast("long").alias("file_size_bytes"),
        line_count(file_text(F.col("file_name"), F.col("content"))).alias("num_of_recs"),
        stamp.alias("transfer_date"))


def sent_file_rows(files: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Transfer rows of files in folders named for a minute, of ``day`` if given, timed by the folder's name."""
    minute = parse_timestamp(F.substring_index("directory", "/", -1), "yyyymmddhh24mi")
    picked = files.filter(minute.isNotNull() if day is None else F.to_date(minute) == F.lit(day))
    return transfer_rows(picked).withColumn("transfer_date", minute)
