"""The strict loader, the older stored layouts, and text and folder exports."""

import os

import pytest

from adlens.plans import exports, ingest
from adlens.schema import LOG_FIELDS, LOG_SCHEMA
from adlens.sources import raw_log as L


def _line(**changed) -> str:
    """A made-up line of the log: every number 1, every text x."""
    kinds = {f.name: f.dataType.typeName() for f in LOG_SCHEMA.fields}
    return ",".join(str(changed.get(n, "x" if kinds[n] == "string" else "1")) for n, _ in LOG_FIELDS)


@pytest.fixture
def data_dir(spark, tmp_path):
    def write(lines):
        rows = [("f", i, line) for i, line in enumerate(lines)]
        spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(f"{tmp_path}/log_lines.parquet")
        return str(tmp_path)
    return write


def test_refused_lines_name_the_first_bad_field(spark, data_dir, tmp_path):
    lines = [
        _line(), _line() + ",,,", "", ",,,", "a,b,,", _line(requestmode="1.5"), _line(winprice="", adpayment="x"),
        _line(requestmode="١٢"), _line(requestmode="\U0001d7ce"), _line(requestmode="2147483648"),
        _line(winprice=" 0x1p3 "), _line(winprice="1e3f"), _line(winprice="nan"), _line(winprice="-Infinity"),
        _line(pw="wide", ph=""), _line(rate="1.5"), _line(requestmode="-"), _line(requestmode="+7"),
    ]
    out = f"{tmp_path}/out"
    got = {r["line_no"]: (r["n_fields"], r["column_name"], r["value"])
           for r in ingest.strict_ingest_log_lines(spark, data_dir(lines), out).collect()}
    first_price = min(("winprice", "adpayment"), key=[n for n, _ in LOG_FIELDS].index)
    assert got == {
        2: (1, None, None), 3: (0, None, None), 4: (2, None, None), 5: (85, "requestmode", "1.5"),
        6: (85, first_price, {"winprice": "", "adpayment": "x"}[first_price]), 8: (85, "requestmode", "\U0001d7ce"),
        9: (85, "requestmode", "2147483648"), 12: (85, "winprice", "nan"), 15: (85, "rate", "1.5"), 16: (85, "requestmode", "-")}
    assert not os.path.exists(f"{out}/events")


def test_lines_are_split_once_to_check_all_their_fields(spark, data_dir, capsys):
    refused = L.refused_log_lines(spark.read.parquet(data_dir([_line()]) + "/log_lines.parquet"))
    refused.explain()
    assert capsys.readouterr().out.count("split(") == 1


def test_short_lines_do_not_stop_the_load(spark, data_dir, tmp_path):
    out = f"{tmp_path}/out"
    refused = ingest.strict_ingest_log_lines(spark, data_dir([_line(requestmode="１２"), "a,b"]), out)
    assert [tuple(r) for r in refused.collect()] == [("f", 1, 2, None, None)]
    assert [r["requestmode"] for r in spark.read.parquet(f"{out}/events").collect()] == [12]


def test_digits_of_other_scripts_are_numbers(spark):
    lines = spark.createDataFrame([(_line(requestmode=v),) for v in ("３", "-१२", "－1", "")], "line string")
    assert [r["requestmode"] for r in L.ingest_log_lines(lines).select("requestmode").collect()] == [3, -12, 0, 0]


@pytest.mark.parametrize("old", sorted(L.LEGACY_COLUMN_NAMES))
def test_older_layouts_load(spark, old):
    lines = spark.createDataFrame([(_line(),)], "line string")
    events = L.ingest_log_lines(lines)
    older = events.withColumnRenamed(L.LEGACY_COLUMN_NAMES[old], old)
    older = older.withColumn("pw", older["pw"].cast("string")).withColumn("ph", older["ph"].cast("string"))
    got = L.normalize_log_schema(older)
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in LOG_SCHEMA]
    assert got.collect() == events.collect()


def test_enriched_events_as_text_load_again(spark, small_dir):
    from adlens.plans.dictionaries import enriched_events
    from conftest import normalize

    lines = exports.enriched_events_text_export(spark, small_dir)
    want = enriched_events(spark, small_dir).fillna("")
    assert normalize(L.ingest_log_lines(lines).collect()) == normalize(want.collect())


def test_a_folder_for_each_province(spark, small_dir, tmp_path):
    out = f"{tmp_path}/provinces"
    rows = exports.city_counts_by_province_export(spark, small_dir, out).collect()
    folders = [f for f in os.listdir(out) if f.startswith("provincename=")]
    assert len(folders) == len({r["provincename"] for r in rows})
