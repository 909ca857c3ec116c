"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _get_java_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder under `parent`. Only that folder is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{prefix}{uuid4().hex}"
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def passing_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a uniquely named temporary folder under `parent`. Only that folder is deleted when the block exits."""
    path = f"{parent.rstrip('/')}/passing-{uuid4().hex}"
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


def get_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the local path of a file or folder, or None if it is on HDFS or an object store."""
    file_system, hadoop_path = _resolve_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def find_last_entry(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the last entry name, in sort order, that matches a glob pattern, or None if nothing matches."""
    file_system, hadoop_path = _resolve_path(spark, f"{escape_glob(folder)}/{pattern}")
    matches = file_system.globStatus(hadoop_path)
    return matches[-1].getPath().getName() if matches else None


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the file or folder exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing folder."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    file_system, target_path = _resolve_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        _resolve_path(spark, source)[1], target_path
    ):
        raise OSError(f"Could not move {source} to {target}")


def read_head(spark: SparkSession, path: str, size: int) -> bytes:
    """Read the first `size` bytes of a file, decompressing it if its extension matches a codec."""
    file_system, hadoop_path = _resolve_path(spark, path)
    codecs = _get_java_class(
        spark, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(file_system.getConf())
    with closing(file_system.open(hadoop_path)) as stream:
        codec = codecs.getCodec(hadoop_path)
        return bytes(
            (codec.createInputStream(stream) if codec else stream).readNBytes(size)
        )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. The path must not already exist."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    file_system, hadoop_path = _resolve_path(spark, temp_path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, path)


def zip_folder(spark: SparkSession, folder: str, archive: str) -> None:
    """Stream all files under a folder into a new ZIP archive."""
    source_fs, root = _resolve_path(spark, folder)
    if not source_fs.isDirectory(root):
        raise NotADirectoryError(folder)
    prefix = f"{source_fs.makeQualified(root).toString()}/"
    files = source_fs.listFiles(root, True)
    target_fs, zip_path = _resolve_path(spark, archive)
    with closing(
        _get_java_class(spark, "java.util.zip.ZipOutputStream")(
            target_fs.create(zip_path, False)
        )
    ) as zip_out:
        while files.hasNext():
            file = files.next().getPath()
            zip_out.putNextEntry(
                _get_java_class(spark, "java.util.zip.ZipEntry")(
                    file.toString().removeprefix(prefix)
                )
            )
            with closing(source_fs.open(file)) as stream:
                stream.transferTo(zip_out)


def write_compact(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write zstd-compressed Parquet to a new folder, to save space on long-lived, replicated results."""
    rows.write.parquet(path, partitionBy=partition_by, compression="zstd")


def write_with_success_marker(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> None:
    """Write Parquet, overwriting any partial output, and add `_SUCCESS` even if the cluster disables markers."""
    options = {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
        "partitionOverwriteMode": "static",
    }
    rows.write.options(**options).parquet(
        path, mode="overwrite", partitionBy=partition_by
    )


def has_success_marker(spark: SparkSession, path: str) -> bool:
    """Return whether `write_with_success_marker` completed for this folder."""
    return exists(spark, f"{path}/_SUCCESS")
