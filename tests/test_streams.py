"""Streaming jobs: the sink equals the batch result after the whole input,
over many micro-batches, out-of-order arrival and a restart."""

import datetime
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from leakguard.operators.clean import clean_table
from leakguard.operators.duplicates import dedup_keep_first
from leakguard.operators.twins import remove_twins
from leakguard.plans import streams as P
from leakguard.plans import streams_sql as S
from leakguard.roles import FLOW_ROLES as R
from leakguard.sources import exports as ex
from leakguard.sources.flow_schema import FLOW_SCHEMA
from leakguard.sources.tables import read_stream_table, read_table
from leakguard.streaming import exports as sx
from leakguard.streaming import flows as sf
from leakguard.streaming import metrics as sm
from tests.support import assert_same_rows, duck, folder

CASES = [
    (P.stream_twin_filter, S.STREAM_TWIN_FILTER_SQL),
    (P.stream_dedup_train, S.STREAM_DEDUP_TRAIN_SQL),
    (P.stream_ingest_exports, S.STREAM_INGEST_EXPORTS_SQL),
    (P.stream_capture_balance, S.STREAM_CAPTURE_BALANCE_SQL),
    (P.stream_model_metrics, S.STREAM_MODEL_METRICS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    path = folder(scale)
    got = job(spark, path).toPandas()
    want = duck(path).sql(sql).df()
    assert_same_rows(got, want)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_micro_batches_do_not_grow_with_the_files(spark, tmp_path, job, sql):
    for path in glob.glob(f"{folder('sf0.001')}/*.parquet"):
        name = os.path.basename(path)
        if name.startswith(("flow_", "export_lines", "model_scores")):
            spark.read.parquet(path).repartition(10).write.parquet(str(tmp_path / name))
    commits = os.path.join(spark.sparkContext.getCheckpointDir().removeprefix("file:"), "stream-*", "checkpoint", "commits", "[0-9]*")
    before = set(glob.glob(commits))
    got = job(spark, str(tmp_path)).toPandas()
    assert 1 < len(set(glob.glob(commits)) - before) <= P.BATCHES
    assert_same_rows(got, duck(folder("sf0.001")).sql(sql).df())


def test_metrics_gather_no_labels_in_the_driver(spark, tmp_path):
    path = folder("sf0.001")
    labels = read_table(spark, path, "flow_test").select(F.col("id").alias("flow_id"), "label")
    query = sm.model_metrics_stream(read_stream_table(spark, path, "model_scores"), labels, str(tmp_path / "sink"),
                                    str(tmp_path / "checkpoint"))
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def _landing(spark, df, parts, first=None):
    """Write ``df`` as ``parts`` files into a fresh landing folder; with
    ``first``, only that many now, and a function that lands the rest."""
    root = tempfile.mkdtemp(prefix="landing-")
    chunks = df.randomSplit([1.0] * parts, seed=5)

    def land(items):
        for i, chunk in items:
            chunk.coalesce(1).write.parquet(os.path.join(root, f"part{i:03d}"))
    numbered = list(enumerate(chunks))
    land(numbered[:first] if first else numbered)
    return root, (lambda: land(numbered[first:]))


def _stream(spark, landing, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .parquet(os.path.join(landing, "*")))


def test_dedup_stream_over_many_batches_and_restart(spark):
    train = read_table(spark, folder("odd"), "flow_train")
    landing, land_rest = _landing(spark, train, 6, first=3)
    work = tempfile.mkdtemp(prefix="dedup-")
    sink, ckpt = os.path.join(work, "sink"), os.path.join(work, "ckpt")
    sf.dedup_stream(_stream(spark, landing, train.schema), R, sink, ckpt).awaitTermination()
    land_rest()
    # a new run resumes from the checkpoint: earlier files are neither lost nor repeated
    sf.dedup_stream(_stream(spark, landing, train.schema), R, sink, ckpt).awaitTermination()
    got = sf.deduplicated_rows(spark, sink, R).select("id", "label")
    clean = clean_table(train, R)
    want = dedup_keep_first(clean, R.dedup_key(clean.columns), R.id).select("id", "label")
    assert sorted(got.collect()) == sorted(want.collect())


def test_dedup_stream_keeps_its_state_off_the_heap(spark, tmp_path):
    path = f"{folder('sf0.001')}/flow_train.parquet"
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.unset(name)    # a session that names no state store
    try:
        arriving = spark.readStream.schema(spark.read.parquet(path).schema).parquet(path[:-1] + "[t]")
        sf.dedup_stream(arriving, R, str(tmp_path / "sink"), str(tmp_path / "checkpoint")).awaitTermination()
        assert spark.conf.get(name, None) is None
    finally:
        spark.conf.set(name, before)
    assert "RocksDBStateStoreProvider" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()


def test_smaller_id_arriving_later_replaces_kept_row(spark):
    train = read_table(spark, folder("sf0.001"), "flow_train")
    row = train.where(F.col("id") == 5)
    late = row.withColumn("id", F.lit(-1).cast("long"))   # same flow, smaller id, later file
    root = tempfile.mkdtemp(prefix="landing-")
    row.write.parquet(os.path.join(root, "a"))
    late.write.parquet(os.path.join(root, "b"))
    work = tempfile.mkdtemp(prefix="dedup-")
    q = sf.dedup_stream(_stream(spark, root, train.schema), R, os.path.join(work, "sink"),
                        os.path.join(work, "ckpt"))
    q.awaitTermination()
    assert [r["id"] for r in sf.deduplicated_rows(spark, os.path.join(work, "sink"), R).collect()] == [-1]


def test_twin_filter_stream_over_many_batches(spark):
    train = read_table(spark, folder("odd"), "flow_train")
    test = read_table(spark, folder("odd"), "flow_test")
    landing, _ = _landing(spark, train, 5)
    work = tempfile.mkdtemp(prefix="twins-")
    q = sf.twin_filter_stream(_stream(spark, landing, train.schema), test, R,
                              os.path.join(work, "sink"), os.path.join(work, "ckpt"))
    q.awaitTermination()
    got = spark.read.parquet(os.path.join(work, "sink")).select("id", "label")
    ctrain, ctest = clean_table(train, R), clean_table(test, R)
    want = remove_twins(ctrain, ctest, R.predictors(ctrain.columns)).select("id", "label")
    assert sorted(got.collect()) == sorted(want.collect())


HEADER = ",".join(FLOW_SCHEMA.fieldNames()) + "\n"


def test_ingest_stream_takes_latest_delivery_whatever_the_order(spark):
    lines = read_table(spark, folder("sf0.01"), "export_lines")
    one = lines.where(F.col("file_name") == lines.select(F.min("file_name")).first()[0])
    newer = one.withColumn("landed_at", F.col("landed_at") + F.expr("INTERVAL 3 DAYS"))
    newer = newer.where(F.col("line_no") <= 20)   # the re-delivery is shorter
    older_late = one.withColumn("landed_at", F.col("landed_at") - F.expr("INTERVAL 1 DAYS"))
    root = tempfile.mkdtemp(prefix="landing-")
    lines.write.parquet(os.path.join(root, "a"))
    newer.write.parquet(os.path.join(root, "b"))
    older_late.write.parquet(os.path.join(root, "c"))     # lands last but is older
    work = tempfile.mkdtemp(prefix="ingest-")
    q = sx.ingest_stream(_stream(spark, root, lines.schema), os.path.join(work, "sink"),
                         os.path.join(work, "ckpt"))
    q.awaitTermination()
    got = sx.ingested_rows(spark, os.path.join(work, "sink")).drop("landed_at")
    everything = lines.unionByName(newer).unionByName(older_late)
    want, _ = ex.ingest_lines(everything)
    assert sorted(got.collect()) == sorted(want.drop("landed_at").collect())
    counts = {(r["capture_date"], r["label"]): r["n"]
              for r in sx.capture_balance(spark, os.path.join(work, "sink")).collect()}
    expected = {(r["capture_date"], r["label"]): r["n"] for r in want.groupBy(
        ex.capture_date(F.col("file_name")).alias("capture_date"), "label").count()
        .withColumnRenamed("count", "n").collect()}
    assert counts == expected


def _delivery(day, lines):
    """Lines of a made-up export delivered on a day of January."""
    landed = datetime.datetime(2026, 1, day)
    return [("flows_20260105.csv", i, line, landed) for i, line in enumerate(lines, 1)]


def _flow_line(number):
    """A made-up data line that only has an id and a label."""
    return ",".join([str(number)] + [""] * 43 + ["1"]) + "\n"


def _land(spark, root, name, rows):
    schema = "file_name string, line_no long, text string, landed_at timestamp"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(root, name))
    return spark.read.parquet(os.path.join(root, name)).schema


def test_redelivery_with_a_wrong_header_removes_the_rows(spark):
    root, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="ingest-")
    sink, ckpt = os.path.join(work, "sink"), os.path.join(work, "ckpt")
    # the first batch has no accepted row, the second repairs the export, the third breaks it again
    schema = _land(spark, root, "a", _delivery(6, ["wrong\n", _flow_line(1)]))
    sx.ingest_stream(_stream(spark, root, schema), sink, ckpt).awaitTermination()
    assert sx.ingested_rows(spark, sink).count() == 0
    _land(spark, root, "b", _delivery(7, [HEADER, _flow_line(1), _flow_line(2)]))
    sx.ingest_stream(_stream(spark, root, schema), sink, ckpt).awaitTermination()
    assert [tuple(r) for r in sx.capture_balance(spark, sink).collect()] == [(datetime.date(2026, 1, 5), 1, 2)]
    _land(spark, root, "c", _delivery(8, ["wrong\n", _flow_line(3)]))
    sx.ingest_stream(_stream(spark, root, schema), sink, ckpt).awaitTermination()
    assert sx.ingested_rows(spark, sink).count() == 0
    assert [(r["line_no"], r["reason"]) for r in sx.quarantined_lines(spark, sink).collect()] == [(2, "bad_header")]


def _forget_last_commit(checkpoint):
    """Leave the checkpoint as a stop between the sink's write and the batch's commit does."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_streams_resume_after_a_stop_before_the_commit(spark):
    scores = read_table(spark, folder("sf0.001"), "model_scores")
    labels = read_table(spark, folder("sf0.001"), "flow_test").select(F.col("id").alias("flow_id"), "label")
    train = read_table(spark, folder("sf0.001"), "flow_train")
    lines = read_table(spark, folder("sf0.001"), "export_lines")
    jobs = [
        (scores, lambda s, sink, ckpt: sm.model_metrics_stream(s, labels, sink, ckpt),
         lambda sink: sm.current_metrics(spark, sink)),
        (train, lambda s, sink, ckpt: sf.dedup_stream(s, R, sink, ckpt),
         lambda sink: sf.deduplicated_rows(spark, sink, R).select("id", "label")),
        (lines, sx.ingest_stream, lambda sink: sx.ingested_rows(spark, sink).select("file_name", "line_no")),
    ]
    for table, run, read in jobs:
        landing, land_rest = _landing(spark, table, 3, first=2)
        work = tempfile.mkdtemp(prefix="resume-")
        sink, ckpt = os.path.join(work, "sink"), os.path.join(work, "ckpt")
        run(_stream(spark, landing, table.schema), sink, ckpt).awaitTermination()
        _forget_last_commit(ckpt)
        land_rest()
        run(_stream(spark, landing, table.schema), sink, ckpt).awaitTermination()
        whole = tempfile.mkdtemp(prefix="whole-")
        run(_stream(spark, landing, table.schema), os.path.join(whole, "sink"), os.path.join(whole, "ckpt")
            ).awaitTermination()
        assert sorted(read(sink).collect(), key=str) == sorted(read(os.path.join(whole, "sink")).collect(), key=str)
