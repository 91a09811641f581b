"""Path and file utilities for any Hadoop file system that Spark is configured to use."""

import re
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Spark writes this marker last, after all part files have been committed.
SUCCESS_MARKER = "_SUCCESS"


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Check whether a Spark output directory contains the success marker."""
    return exists(spark, f"{directory}/{SUCCESS_MARKER}")


def is_file(spark: SparkSession, path: str) -> bool:
    """Check whether `path` is a file rather than a directory. The path must exist."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths under `directory` that match `pattern`."""
    fs, hadoop_path = resolve(spark, f"{escape_glob(directory)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def version(spark: SparkSession, path: str) -> str:
    """Return a version identifier built from the file's modification time and size."""
    fs, hadoop_path = resolve(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return f"{status.getModificationTime()}-{status.getLen()}"


def publish_directory(spark: SparkSession, staging_dir: str, path: str) -> None:
    """Publish a fully written staging directory by renaming it to `path`."""
    fs, hadoop_path = resolve(spark, path)
    fs.mkdirs(hadoop_path.getParent())
    if not fs.rename(resolve(spark, staging_dir)[1], hadoop_path):
        raise OSError(f"could not rename {staging_dir} to {path}")


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = resolve(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
