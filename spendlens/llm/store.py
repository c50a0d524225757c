"""Checkpoints, and binary files that tasks write to the folder all executors share."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from spendlens.session import storage_dir


def checkpoint(frame: DataFrame) -> DataFrame:
    """Store the rows in the shared folder and forget how they were made."""
    storage_dir(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame) -> DataFrame:
    """Write the rows to the shared folder and read them back, for loops that join a table with itself.

    A checkpoint keeps the estimated size of the plan behind it.  Each join multiplies the
    estimates of both sides, so after some rounds that number alone would fill the
    driver's memory.  Here the estimate is the size of the files.
    """
    path = new_folder(frame.sparkSession, "rows")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def new_folder(spark: SparkSession, kind: str) -> str:
    """The address of a fresh folder for one run's files, in the shared folder."""
    root = storage_dir(spark)
    return f"{root if '://' in root or root.startswith('file:') else 'file://' + root}/{kind}-{uuid.uuid4().hex}"


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address such as ``file:///...``, ``hdfs://...`` or ``s3://...``, and the path there."""
    return fs.FileSystem.from_uri(folder)


@contextmanager
def new_file(folder: str, suffix: str):
    """Open a file of a new name for writing; gives its name and the stream.

    A repeated task writes another file.  Readers go by the names in an index that Spark
    writes from the tasks that succeeded, so a lost task's file is never read.
    """
    system, path = file_system(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    with system.open_output_stream(f"{path}/{name}", compression=None) as stream:
        yield name, stream
