"""Hadoop file system operations that Spark's readers and writers do not provide."""

import json
import uuid
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path's fully qualified URI, which resolves the same way on every node."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def create(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _locate(spark, folder)
    fs.mkdirs(hadoop_path)


def get_or_store_value(spark: SparkSession, folder: str, value: str) -> str:
    """Return the value already stored in the directory, or store and return `value`."""
    stored_values = list_names(spark, folder)
    if not stored_values:
        create(spark, f"{folder}/{value}")
    return stored_values[0] if stored_values else value


def write_json_file(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically write a small JSON file. The path must not already exist."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _locate(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(json.dumps(content, indent=2).encode())
    move(spark, temp_path, path)


def read_json_file(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file, or return None if it does not exist."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def claim(spark: SparkSession, path: str) -> str:
    """Mark a path as safe to overwrite and return it. It must be unused or already claimed.

    The hidden ownership marker is stored next to the directory, so it survives an interrupted write.
    """
    fs, hadoop_path = _locate(spark, path)
    marker = _locate(
        spark, f"{hadoop_path.getParent().toString()}/.{hadoop_path.getName()}.loanflow"
    )[1]
    if not fs.exists(marker):
        if fs.exists(hadoop_path):
            raise FileExistsError(
                f"{path} was not written by loanflow and will not be replaced"
            )
        fs.createNewFile(marker)
    return path


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory. The target must not already exist."""
    fs, target_path = _locate(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(_locate(spark, source)[1], target_path):
        raise OSError(f"cannot move {source} to {target}")


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
