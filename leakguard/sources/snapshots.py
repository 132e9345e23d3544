"""Small versioned records that say which files of a folder count.

A writer adds files first and then records a snapshot that names them. A snapshot
appears whole, by renaming, and is never changed, so readers go from one complete
state to the next and a writer that stops halfway leaves the last one in force. A
folder has one writer at a time.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


def _open(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/snapshots")
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def record_snapshot(spark: SparkSession, folder: str, version: str, content: dict) -> None:
    """Record ``content`` as ``version``; versions count in the order of their names."""
    files, path = _open(spark, folder)
    waiting, final = (spark._jvm.org.apache.hadoop.fs.Path(path, name) for name in (f"_{version}", version))
    out = files.create(waiting, False)
    out.write(bytearray(json.dumps(content), "utf-8"))
    out.close()
    if not files.rename(waiting, final):
        raise FileExistsError(f"{final} exists or could not be written")


def newest_snapshot(spark: SparkSession, folder: str, before: str | None = None) -> dict | None:
    """Content of the last version, or of the last one that sorts before ``before``."""
    files, path = _open(spark, folder)
    if not files.exists(path):
        return None
    names = [status.getPath().getName() for status in files.listStatus(path)]
    names = [n for n in names if n[0] not in "_." and (before is None or n < before)]
    if not names:
        return None
    content = files.open(spark._jvm.org.apache.hadoop.fs.Path(path, max(names)))
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(content, "UTF-8"))
    finally:
        content.close()
