"""Small-file access on any file system that Spark supports (local, HDFS, object stores)."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections import defaultdict
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = resolve(spark, path)
    return fs.isFile(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
    fs, hadoop_path = resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def fingerprint(df: DataFrame) -> str | None:
    """Hash the paths, sizes and modification times of the input files of ``df``; return None if it has none."""
    names_by_folder = defaultdict(set)
    for path in df.inputFiles():
        folder, _, name = unquote(path).rpartition("/")
        names_by_folder[folder].add(name)
    file_metadata = []
    for folder, names in names_by_folder.items():
        fs, hadoop_path = resolve(df.sparkSession, folder)
        for status in fs.listStatus(hadoop_path):
            if (name := status.getPath().getName()) in names:
                file_metadata.append(
                    f"{folder}/{name} {status.getLen()} {status.getModificationTime()}\n"
                )
    return (
        hashlib.sha256("".join(sorted(file_metadata)).encode()).hexdigest()
        if file_metadata
        else None
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: Any) -> None:
    """Serialize ``content`` as JSON and write it atomically with ``create``."""
    create(spark, path, json.dumps(content, indent=2).encode())


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. An existing file is never overwritten."""
    fs, hadoop_path = resolve(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.pending")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another run")
