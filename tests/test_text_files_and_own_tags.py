"""Logs read from text files, and tag families of the caller's own."""

from pyspark.sql import functions as F

from adlens.operators.tagging import event_tags
from adlens.plans.catalog import Catalog
from adlens.sources.raw_log import ingest_log_lines
from adlens.sources.tables import scan_ad_log


def test_text_files_give_the_events_of_their_lines(spark, small_dir, tmp_path):
    # A text file has no lines with a carriage return inside.
    lines = Catalog(spark, small_dir).log_lines().where(~F.contains("line", F.lit("\r")))
    expected = ingest_log_lines(lines, all_columns=True).collect()
    for i, row in enumerate(lines.groupBy("file_name").agg(F.collect_list("line").alias("lines")).collect()):
        (tmp_path / f"hour-{i}.log").write_text("\n".join(row["lines"]) + "\n", encoding="utf-8")
    scanned = scan_ad_log(spark, str(tmp_path))
    assert scanned.columns == ["file_name", "line"] and scanned.count() == lines.count()
    got = ingest_log_lines(scanned, all_columns=True).collect()
    assert len(expected) > 100 and sorted(map(repr, got)) == sorted(map(repr, expected))


def test_own_tags_join_those_of_an_event(spark, small_dir):
    cat = Catalog(spark, small_dir)
    side = cat.apps(), cat.stop_words(), cat.areas()
    day = F.array(F.concat(F.lit("DAY"), F.coalesce(F.substring("requestdate", 1, 10), F.lit(""))))
    log = cat.events().withColumn("row", F.monotonically_increasing_id()).cache()
    plain = {r["row"]: r["tags"] for r in event_tags(log, *side).select("row", "tags").collect()}
    rows = event_tags(log, *side, extra=(day, F.array(F.lit("D00010001")))).select("row", "requestdate", "tags").collect()
    for r in rows:
        assert r["tags"] == sorted({*plain[r["row"]], "D00010001", f"DAY{(r['requestdate'] or '')[:10]}"})
    log.unpersist()
