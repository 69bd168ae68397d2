import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from brute import pairs, parsed_lines, sigmoid
from cohortlab.plans import landing, models
from cohortlab.sources import landing as land
from cohortlab.sources.landing import read_event_table
from cohortlab.sources.tables import LANDING_SCHEMA, SVM_LINES_SCHEMA, read_table
from cohortlab.streaming import jobs, learning


def stage_by_arrival(spark, table, folder):
    """Write a stored delivery table as one Parquet folder per delivered
    file, in arrival order, so a file source sees files arrive one by one."""
    files = [r.feed_file for r in table.groupBy("feed_file").agg(F.min("arrived_at").alias("a"))
             .orderBy("a", "feed_file").collect()]
    for i, name in enumerate(files):
        table.where(F.col("feed_file") == name).coalesce(1).write.parquet(f"{folder}/{i:05d}")
        mtime = 1_700_000_000 + i * 10
        for root, _, names in os.walk(f"{folder}/{i:05d}"):
            for n in names:
                os.utime(os.path.join(root, n), (mtime, mtime))
    return len(files)


def split_source(spark, table, folder, schema, newest_first, parts=6):
    """A stream over a stored table in ``parts`` files that cut delivered
    files anywhere, one file per micro-batch."""
    rows = table.orderBy("feed_file", "line_no").collect()
    size = -(-len(rows) // parts)
    for i in range(parts):
        spark.createDataFrame(rows[i * size : (i + 1) * size], table.schema).coalesce(1).write.parquet(f"{folder}/{i}")
        mtime = 1_700_000_000 + (parts - i if newest_first else i) * 10
        for name in os.listdir(f"{folder}/{i}"):
            os.utime(f"{folder}/{i}/{name}", (mtime, mtime))
    return lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


@pytest.mark.parametrize("newest_first", [False, True])
def test_files_that_arrive_in_parts_lose_no_line(spark, data_root, tmp_path, newest_first):
    data_dir = os.path.join(data_root, "sf0.1")
    source = split_source(spark, read_table(spark, data_dir, "landing_lines"), str(tmp_path / "lines"), LANDING_SCHEMA, newest_first)
    for run in (jobs.ingest_events_stream, jobs.patient_activity_stream):
        for _ in range(2):  # the second start must add nothing
            run(source(), str(tmp_path / run.__name__), str(tmp_path / f"{run.__name__}_checkpoint"))
    loaded = landing.ingest_landing_events(spark, data_dir)
    streamed = read_event_table(spark, str(tmp_path / "ingest_events_stream"))
    assert streamed.count() == loaded.count() and streamed.exceptAll(loaded).isEmpty()
    totals = jobs.read_activity(spark, str(tmp_path / "patient_activity_stream")).select("patient_id", "new_events", "last_event_date")
    expected = loaded.groupBy("patient_id").agg(F.count("*").alias("n"), F.max("event_date").alias("d"))
    assert totals.count() == expected.count() and totals.exceptAll(expected).isEmpty()


@pytest.mark.parametrize("newest_first", [False, True])
def test_samples_that_arrive_in_parts_are_scored_and_learned_once(spark, data_root, tmp_path, newest_first):
    data_dir = os.path.join(data_root, "sf0.1")
    source = split_source(spark, read_table(spark, data_dir, "svm_samples"), str(tmp_path / "lines"), SVM_LINES_SCHEMA, newest_first)
    registry, weights = (read_table(spark, data_dir, t) for t in ("model_registry", "model_weights"))
    scored, learned = str(tmp_path / "scored"), str(tmp_path / "learned")
    start = weights.join(registry.where("ensemble = 'baseline'"), "model_id", "left_semi").select("idx", "weight")
    for _ in range(2):
        jobs.score_samples_stream(source(), registry.where("ensemble = 'bag5'"), weights, scored, f"{scored}_checkpoint")
        learning.score_and_learn_stream(source(), start, learned, f"{learned}_checkpoint")
    lines = parsed_lines(data_dir)
    keys = {(r[0], r[1]) for r in lines}
    for found in (jobs.read_scores(spark, scored), learning.read_learning_scores(spark, learned)):
        found = [(r.feed_file, r.line_no) for r in found.select("feed_file", "line_no").collect()]
        assert len(found) == len(keys) and set(found) == keys

    def loss(table):
        w = np.zeros(3000)
        for r in table.collect():
            w[r.idx] = r.weight
        p = [(r[2], sigmoid(sum(w[i] * v for i, v in pairs(r[3])))) for r in lines if r[4] <= 0.2]
        return -np.mean([np.log(q if y else 1 - q) for y, q in p])

    assert loss(learning.read_version(spark, learned, 6)) <= 0.99 * loss(start)
    first = learning.read_learning_scores(spark, learned).where("model_version = 0").limit(50).collect()
    w = {r.idx: r.weight for r in start.collect()}
    by_key = {(r[0], r[1]): r[3] for r in lines}
    for r in first:
        assert r.probability == pytest.approx(sigmoid(sum(w.get(i, 0) * v for i, v in pairs(by_key[r.feed_file, r.line_no]))), abs=1e-9)


def test_stream_ingest_equals_batch_ingest(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    table = read_table(spark, data_dir, "landing_lines")
    stage_by_arrival(spark, table, str(tmp_path / "in"))
    src = lambda: spark.readStream.schema(LANDING_SCHEMA).option("maxFilesPerTrigger", 2).parquet(
        str(tmp_path / "in" / "*"))
    out, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    jobs.ingest_events_stream(src(), out, ck)
    jobs.ingest_events_stream(src(), out, ck)
    streamed = read_event_table(spark, out)
    batch = landing.ingest_landing_events(spark, data_dir)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_stream_scores_equal_batch_scores(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    table = read_table(spark, data_dir, "svm_samples")
    stage_by_arrival(spark, table, str(tmp_path / "in"))
    registry = read_table(spark, data_dir, "model_registry").where("ensemble = 'bag5'")
    weights = read_table(spark, data_dir, "model_weights")
    src = lambda: spark.readStream.schema(SVM_LINES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(
        str(tmp_path / "in" / "*"))
    out, ck = str(tmp_path / "scores"), str(tmp_path / "ck")
    jobs.score_samples_stream(src(), registry, weights, out, ck)
    got = {(r.feed_file, r.line_no): r.probability for r in jobs.read_scores(spark, out).collect()}
    exp = {(r.feed_file, r.line_no): r.probability
           for r in models.predict_ensemble(spark, data_dir).where("ensemble = 'bag5'").collect()}
    assert got.keys() == exp.keys()
    assert all(abs(got[k] - exp[k]) < 1e-9 for k in exp)


def test_patient_activity_across_batches_and_restart(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    table = read_table(spark, data_dir, "landing_lines")
    stage_by_arrival(spark, table, str(tmp_path / "in"))
    src = lambda: spark.readStream.schema(LANDING_SCHEMA).option("maxFilesPerTrigger", 3).parquet(
        str(tmp_path / "in" / "*"))
    out, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    jobs.patient_activity_stream(src(), out, ck)
    jobs.patient_activity_stream(src(), out, ck)
    got = {r.patient_id: (r.new_events, r.first_arrival, r.last_event_date)
           for r in jobs.read_activity(spark, out).collect()}
    loaded = landing.ingest_landing_events(spark, data_dir)
    arrivals = table.select("feed_file", "line_no", "arrived_at").dropDuplicates(["feed_file", "line_no"])
    exp = {r.patient_id: (r.n, r.a, r.d) for r in loaded.join(arrivals, ["feed_file", "line_no"])
           .groupBy("patient_id").agg(F.count("*").alias("n"), F.min("arrived_at").alias("a"),
                                      F.max("event_date").alias("d")).collect()}
    assert got == exp


def activity(spark, folder):
    return {r.patient_id: tuple(r)[1:] for r in jobs.read_activity(spark, folder).collect()}


def test_compaction_stopped_halfway_loses_nothing(spark, data_root, tmp_path, monkeypatch):
    data_dir = os.path.join(data_root, "odd")
    source = split_source(spark, read_table(spark, data_dir, "landing_lines"), str(tmp_path / "lines"), LANDING_SCHEMA, False)
    jobs.patient_activity_stream(source(), str(tmp_path / "plain"), str(tmp_path / "plain_checkpoint"))
    expected = activity(spark, str(tmp_path / "plain"))

    monkeypatch.setattr(jobs, "COMPACT_EVERY", 3)
    out, checkpoint, exists = str(tmp_path / "compacted"), str(tmp_path / "checkpoint"), land._exists
    with monkeypatch.context() as broken:
        # Fails once the first version is written, before it is named.
        broken.setattr(land, "COMPACTIONS_SCHEMA", "no schema")
        with pytest.raises(Exception):
            jobs.patient_activity_stream(source(), out, checkpoint)
    assert exists(spark, f"{out}/_compacted/totals") and not exists(spark, f"{out}/_compactions")
    for _ in range(2):
        jobs.patient_activity_stream(source(), out, checkpoint)
    assert activity(spark, out) == expected
    files = land.committed_rows(spark, out, "totals", jobs._TOTALS_SCHEMA).inputFiles()
    assert files and all("/_compacted/totals/" in name for name in files)


def test_batches_read_only_scores_of_their_files(spark, tmp_path):
    for batch, name in enumerate(("a.txt", "b.txt", "b.txt")):  # made up for the test
        rows = spark.createDataFrame([(name, batch, None, 1, 0.5)], jobs.SCORE_SCHEMA)
        rows.write.parquet(f"{tmp_path}/scores/batch_id={batch}")
        jobs._commit_batch(rows, str(tmp_path), batch)
    asked = spark.createDataFrame([("b.txt",)], "feed_file string")
    known = jobs.read_scores(spark, str(tmp_path), asked, but=2)
    assert [r.line_no for r in known.collect()] == [1]
    assert all("batch_id=1/" in name for name in known.inputFiles())
    assert jobs.read_scores(spark, str(tmp_path)).count() == 3
