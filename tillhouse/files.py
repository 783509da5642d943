"""File operations not covered by the DataFrame API, for any file system accessible to Spark."""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Iterator
from contextlib import closing
from datetime import datetime, timezone

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_publish_lock = threading.Lock()


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_modification_time(spark: SparkSession, path: str) -> datetime:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return datetime.fromtimestamp(
        file_system.getFileStatus(hadoop_path).getModificationTime() / 1000,
        timezone.utc,
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file or directory tree."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def literal(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def depth(spark: SparkSession, path: str) -> int:
    """Return the depth of a path relative to its file system root."""
    return resolve_hadoop_path(spark, qualify_path(spark, path))[1].depth()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def walk(spark: SparkSession, directory: str) -> Iterator[tuple[str, int]]:
    """Recursively yield the absolute path and size of each file in a directory, including hidden and empty files."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    for entry in file_system.listStatus(hadoop_path):
        if entry.isDirectory():
            yield from walk(spark, entry.getPath().toString())
        else:
            yield entry.getPath().toString(), entry.getLen()


def read_first_bytes(spark: SparkSession, path: str, length: int) -> bytes:
    """Read the first ``length`` bytes of a file, decompressing based on its extension as Spark readers do."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(file_system.getConf())
    codec = codec_factory.getCodec(hadoop_path)
    raw_stream = file_system.open(hadoop_path)
    with closing(
        codec.createInputStream(raw_stream) if codec else raw_stream
    ) as stream:
        return bytes(stream.readNBytes(length))


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def publish(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a fully written file or directory to its final path, which must not already exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path.getParent())
    # HDFS rejects a rename onto an existing file, but the local file system overwrites it, so a lock is needed.
    with _publish_lock:
        if file_system.exists(hadoop_path) or not file_system.rename(
            resolve_hadoop_path(spark, staging_path)[1], hadoop_path
        ):
            raise FileExistsError(path)


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically, so readers never see a partial write."""
    staging_path = f"{path}.draft-{uuid.uuid4().hex}"
    write_text(spark, staging_path, text)
    publish(spark, staging_path, path)
