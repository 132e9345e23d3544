"""Fingerprints of whole files against hashlib, read at once and piece by piece."""

import hashlib

import pytest

from leakguard.plans.features import write_manifest
from leakguard.sources.fingerprints import MAX_VALUE_BYTES, file_fingerprints


@pytest.mark.parametrize("value_bytes", [0, 10, MAX_VALUE_BYTES])
def test_files_of_any_size(spark, tmp_path, value_bytes):
    contents = {"empty": b"", "a b%20ü.csv": b"x,y\r\n1,2", "long": bytes(range(256)) * 70_000}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    out = file_fingerprints(spark, [str(tmp_path)], value_bytes).collect()
    assert sorted((r["n_bytes"], r["sha256_16"]) for r in out) == sorted(
        (len(c), hashlib.sha256(c).hexdigest()[:16]) for c in contents.values() if c)


def test_a_file_beyond_the_largest_value(spark, tmp_path):
    size = MAX_VALUE_BYTES + 10
    with open(tmp_path / "sparse", "wb") as out:   # holds only zeros, so it takes no room on disk
        out.truncate(size)
    digest = hashlib.sha256()
    for at in range(0, size, 1 << 24):
        digest.update(bytes(min(1 << 24, size - at)))
    row = file_fingerprints(spark, [str(tmp_path / "sparse")]).first()
    assert (row["n_bytes"], row["sha256_16"]) == (size, digest.hexdigest()[:16])


def test_manifest_digests_files_in_several_tasks(spark, tmp_path):
    spark.range(60).repartition(6).write.parquet(str(tmp_path / "input"))
    context = spark.sparkContext
    context.setJobGroup("manifest", "fingerprints of six files")
    write_manifest(spark.range(1), [str(tmp_path / "input")], str(tmp_path / "out"))
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("manifest") for s in tracker.getJobInfo(job).stageIds]
    assert max(s.numTasks for s in stages if s) >= 6
    assert spark.read.json(str(tmp_path / "out" / "input_fingerprints")).count() == 6
