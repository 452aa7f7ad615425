"""Ingest of the request log: statuses, typed outputs per kind, quarantine."""

import tempfile

from tendara.sources.change_log import ingest_change_requests, ingested_part, write_ingested
from tendara.sources.tables import Tables


def test_ingest_outputs_partition_the_requests(spark, sf001):
    log = Tables(spark, sf001).change_requests
    status = ingest_change_requests(log)
    assert status.count() == log.select("request_id").distinct().count()
    out = tempfile.mkdtemp(prefix="tendara-ingest-") + "/out"
    write_ingested(log, out)
    ok = {r.kind: r["count"] for r in status.filter("status = 'ok'").groupBy("kind").count().collect()}
    for kind, n in ok.items():
        assert spark.read.parquet(ingested_part(spark, out, f"typed-{kind}")).count() == n, kind
    bad = status.filter("status <> 'ok'").count()
    assert spark.read.parquet(ingested_part(spark, out, "quarantine")).count() == bad
    again = ingest_change_requests(log)
    assert sorted(again.collect()) == sorted(status.collect())


def test_jobs_read_an_existing_request_store(spark, sf001):
    from tendara.plans import changes
    log = Tables(spark, sf001).change_requests
    out = tempfile.mkdtemp(prefix="tendara-store-") + "/out"
    write_ingested(log, out)
    from_store = Tables(spark, sf001, request_store=ingested_part(spark, out, "store"))
    direct = Tables(spark, sf001)
    assert sorted(changes.create_rfqs(from_store).collect()) == sorted(changes.create_rfqs(direct).collect())


def test_bodies_are_one_object(spark):
    from tendara.functions.body import is_object
    # Bodies made up for the test.
    bodies = {'{"a":1}': True, ' {"a":1} ': True, '{"a":1,"a":2}': True, "{}": True, '{"a":1}}': False, '{"a":1} x': False, '{"a":1},{"b":2}': False,
              "[]": False, "1": False, "null": False, "": False, '{"a":': False, None: False}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", is_object("body").alias("ok")).collect()
    assert {r.body: r.ok for r in rows} == bodies


def test_stopped_ingest_goes_on(spark, sf001, monkeypatch):
    from tendara.sources import change_log
    log = Tables(spark, sf001).change_requests
    out = tempfile.mkdtemp(prefix="tendara-stopped-") + "/out"
    typed = change_log.typed_requests

    def stop_at_score(requests, kind):
        if kind == "score":
            raise KeyboardInterrupt
        return typed(requests, kind)

    monkeypatch.setattr(change_log, "typed_requests", stop_at_score)
    try:
        write_ingested(log, out)
    except KeyboardInterrupt:
        pass
    monkeypatch.undo()
    before = ingested_part(spark, out, "typed-quote")
    write_ingested(log, out)
    assert ingested_part(spark, out, "typed-quote") == before
    ok = ingest_change_requests(log).filter("status = 'ok' and kind = 'score'").count()
    assert spark.read.parquet(ingested_part(spark, out, "typed-score")).count() == ok
