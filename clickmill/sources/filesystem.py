"""Path utilities for Hadoop-compatible file systems: local disk, HDFS and object stores."""

import posixpath
import re
from collections.abc import Mapping
from datetime import datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# S3A settings for a job on a cloud host: IAM instance role credentials, virtual-hosted-style
# addressing, TLS, the public endpoint, and multi-object delete disabled.
S3A_HOST_ROLE_SETTINGS = {
    "fs.s3a.aws.credentials.provider": (
        "org.apache.hadoop.fs.s3a.auth.IAMInstanceCredentialsProvider"
    ),
    "fs.s3a.path.style.access": "false",
    "fs.s3a.connection.ssl.enabled": "true",
    "fs.s3a.endpoint": "s3.amazonaws.com",
    "fs.s3a.multiobjectdelete.enable": "false",
}

# By default a file stream silently skips files more than a week older than the newest it has seen.
# This can drop late-arriving files that are copied in with their original modification time.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def s3a_settings(endpoint: str | None = None) -> dict[str, str]:
    """Return the settings for ``s3a://`` roots, optionally overriding the public endpoint."""
    return S3A_HOST_ROLE_SETTINGS | ({"fs.s3a.endpoint": endpoint} if endpoint else {})


def configure_storage(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply Hadoop ``fs.*`` settings to all subsequent reads and writes in this session."""
    for key, value in settings.items():
        spark.conf.set(key, value)


def resolve_hadoop_path(spark: SparkSession, uri: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``uri``, using the session's settings."""
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def _glob_status(spark: SparkSession, pattern: str):
    filesystem, path = resolve_hadoop_path(spark, pattern)
    return filesystem.globStatus(path) or []


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the glob."""
    return len(_glob_status(spark, pattern)) > 0


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and directories that match the glob."""
    return sorted(
        status.getPath().toString() for status in _glob_status(spark, pattern)
    )


def has_file(spark: SparkSession, pattern: str, cutoff: datetime | None = None) -> bool:
    """Return whether the glob matches a file (not a directory) modified at or before ``cutoff``."""
    cutoff_ms = float("inf") if cutoff is None else 1000 * cutoff.timestamp()
    return any(
        s.isFile() and s.getModificationTime() <= cutoff_ms
        for s in _glob_status(spark, pattern)
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def is_hidden(path: str) -> bool:
    """Return whether Spark's readers treat this file name as hidden and ignore it."""
    return posixpath.basename(path).startswith(("_", "."))
