"""Utilities for inspecting Hadoop-compatible file systems and generating scratch paths."""

import re
import tempfile
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory, without creating it.

    If no checkpoint directory is configured, fall back to a temporary directory in local mode only.
    """
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillcast-"))
        root = spark.sparkContext.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, using Spark's default file system and working directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def find(spark: SparkSession, root: str, pattern: str) -> list[list[str]]:
    """Return the paths under ``root`` matching the glob ``pattern``, as lists of relative path segments."""
    escaped_root = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", root)
    fs, hadoop_path = _get_fs_and_path(spark, f"{escaped_root}/{pattern}")
    depth = pattern.count("/") + 1
    return [
        status.getPath().toString().split("/")[-depth:]
        for status in fs.globStatus(hadoop_path) or ()
    ]


def set_increasing_mtimes(
    spark: SparkSession, folder: str, file_names: Sequence[str]
) -> None:
    """Set increasing modification times so that a file stream processes the files in the given order."""
    now_ms = int(time.time() * 1000)
    for age_seconds, file_name in enumerate(reversed(file_names)):
        fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/{file_name}")
        fs.setTimes(hadoop_path, now_ms - 1000 * age_seconds, -1)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
