"""Streaming readers over landed tables.

A landed table is either a folder of Parquet files, to which new files are
added as data lands, or a single Parquet file.  The file stream source needs
a folder, so a single file is read as its folder filtered to that file name.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rankscope.session import use_utc

# New files of about this size in all make up a micro-batch.  Each batch has
# a fixed cost, so the number of batches follows the data, not the files.
BATCH_SIZE = 512 << 20


def read_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet table at ``path``; each
    micro-batch takes new files up to ``BATCH_SIZE``, or up to
    ``files_per_trigger`` of them if given."""
    use_utc(spark)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger is None:
        reader = reader.option("maxBytesPerTrigger", BATCH_SIZE)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
