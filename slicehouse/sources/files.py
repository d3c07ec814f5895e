"""Hadoop file system operations that the DataFrame API doesn't provide."""

from __future__ import annotations

import re
from contextlib import closing

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names directly under `folder`. Return an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def data_files_in(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names directly under `folder`, excluding those Spark treats as hidden."""
    return [
        name for name in list_folder(spark, folder) if not name.startswith(("_", "."))
    ]


def list_subfolders_with_file(spark: SparkSession, folder: str, name: str) -> list[str]:
    """List the names of the immediate subfolders of `folder` that contain a file called `name`."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    fs, pattern = resolve_hadoop_path(spark, f"{escaped_folder}/*/{name}")
    matches = fs.globStatus(pattern) or ()
    return [status.getPath().getParent().getName() for status in matches]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create `folder` and its parents if they don't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder to `new_path`, which must not exist."""
    fs, source_path = resolve_hadoop_path(spark, path)
    target_path = resolve_hadoop_path(spark, new_path)[1]
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Can't move {path} to {new_path}")


def move_data_files(spark: SparkSession, folder: str, new_folder: str) -> None:
    """Move the data files in `folder` to `new_folder`, relying on Spark's unique file names."""
    fs, source_path = resolve_hadoop_path(spark, folder)
    target_path = resolve_hadoop_path(spark, new_folder)[1]
    fs.mkdirs(target_path)
    for name in data_files_in(spark, folder):
        if not fs.rename(
            source_path.suffix(f"/{name}"), target_path.suffix(f"/{name}")
        ):
            raise OSError(f"Can't move {folder}/{name} into {new_folder}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file. Return "" if it is missing or fails its checksum (partial write)."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    try:
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() == "ChecksumException":
            return ""
        raise


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write `text` to a small file, overwriting any existing content."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())
