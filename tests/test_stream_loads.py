"""Jobs that load new rows from a stream: restarts, late arrivals and rejects."""

import uuid

from compare import data_dir
from eventforge.plans import landed, topic


def grow(spark, scratch, name, part):
    """Add half ``part`` of a table's rows to the data folder ``scratch``, repeating a few rows of the other half."""
    rows = spark.read.parquet(f"{data_dir('odd')}/{name}.parquet")
    key = "message_id" if name == "messages" else "file_path"
    rows.where(f"pmod(hash({key}), 2) = {part} OR pmod(hash({key}), 10) = 3").write.mode("append").parquet(f"{scratch}/{name}.parquet")


def same_rows(got, want):
    text = lambda df: sorted(map(str, df.select(want.columns).collect()))
    assert text(got) == text(want) and want.count()


def test_loads_go_on_where_they_stopped(spark, scratch):
    jobs = {"messages": [topic.topic_to_event_table], "landed_lines": [landed.ingest_landed_files, landed.files_to_topic]}
    for name, loads in jobs.items():
        run = uuid.uuid4().hex
        grow(spark, scratch, name, 0)
        some = [load(spark, scratch, run_id=run).count() for load in loads]
        grow(spark, scratch, name, 1)
        for load, before in zip(loads, some, strict=True):
            now = load(spark, scratch, run_id=run)
            assert 0 < before < now.count()
            same_rows(now, load(spark, data_dir("odd")))


def test_compacted_lines_are_those_of_the_audited_files(spark):
    folder, run = data_dir("odd"), uuid.uuid4().hex
    kept = landed.audit_landed_files(spark, folder).where("folder_ok").selectExpr("sum(lines - blank)").first()[0]
    once = landed.compact_landed_files(spark, folder, run_id=run)
    assert once.count() == kept > 0
    assert once.selectExpr("count(DISTINCT _metadata.file_path) = count(DISTINCT folder)").first()[0]
    assert all(r[0].startswith("compacted/") for r in once.select("folder").distinct().collect())
    assert landed.compact_landed_files(spark, folder, run_id=run).count() == kept
