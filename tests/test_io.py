"""Sources and sinks: round trips, idempotent merges, sheet ranges and key checks."""

from __future__ import annotations

import datetime as dt

import pytest

import fixtures as fx
from sitrep.sources.dimensions import load_dimension
from sitrep.sources.lab_feed import TYPED_COLUMNS, ingest, merge_delivery, quarantined_rows
from sitrep.sources.sinks import publish_once, published, read_report, write_report
from sitrep.sources.tables import CASE_COLUMNS, CASE_SCHEMA
from sitrep.sources.typed_tables import read_typed, write_typed


def rowset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csv_round_trip_keeps_headers_and_padding(spark, tmp_path):
    df = spark.createDataFrame([("Nunavut ", 1, None), (" Île", None, 2.5)], "`Location, name` string, `Total cases` long, x double")
    path = str(tmp_path / "out")
    write_report(df, path, "csv")
    back = read_report(spark, path, df.schema, "csv")
    assert back.columns == df.columns
    assert rowset(back) == rowset(df)
    with open(next((tmp_path / "out").glob("part-*.csv"))) as f:
        assert f.readline().strip() == '"Location, name",Total cases,x'


def test_publish_once_writes_a_product_once(spark, tmp_path):
    path = str(tmp_path / "product")
    df = spark.range(3)
    assert published(spark, path) is None
    (tmp_path / "product" / "attempt-0" / "_temporary").mkdir(parents=True)  # as a stopped write leaves it
    assert published(spark, path) is None
    written = publish_once(df, path)
    assert published(spark, path) == written == publish_once(spark.range(5), path)
    assert read_report(spark, written).count() == 3


def test_parquet_keeps_display_headers(spark, tmp_path):
    df = spark.createDataFrame([("a", "1")], "`Total cases, March 01, 2021` string, `Percent Positivity (Jan 31-6)` string")
    write_report(df, str(tmp_path / "t"))
    assert read_report(spark, str(tmp_path / "t")).columns == df.columns


def _feed(spark):
    rows = fx.H1 + fx.H2 + [(None, "2021-03-01", 1, 1, None), ("Yukon", "N/A", 1, 1, None)]
    raw = fx.lab_raw(spark, rows)
    return raw.unionByName(raw.limit(3))  # resends repeat id and row


def test_ingest_quarantines_and_deduplicates(spark, tmp_path):
    raw = _feed(spark)
    typed = ingest(raw)
    assert typed.columns == TYPED_COLUMNS
    assert typed.count() == typed.select("submission_id").distinct().count() == len(fx.H1) + len(fx.H2)
    assert quarantined_rows(raw).count() == 2
    path = str(tmp_path / "typed")
    write_typed(typed, path, "report_day")
    first = rowset(read_typed(spark, path))
    write_typed(typed, path, "report_day")
    assert rowset(read_typed(spark, path)) == first


@pytest.mark.parametrize("granularity", ["month", "day"])
def test_merges_are_idempotent_and_cut_independent(spark, tmp_path, granularity):
    raw = _feed(spark)
    whole = rowset(ingest(raw))
    for i, cut in enumerate(["2021-03-02", "2021-03-05"]):
        path = str(tmp_path / f"merged{i}")
        early = raw.where(f"substring(report_date, 1, 10) <= '{cut}'")
        late = raw.where(f"substring(report_date, 1, 10) >= '2021-03-02'")
        merge_delivery(spark, early, path, granularity)
        merge_delivery(spark, late, path, granularity)
        merge_delivery(spark, late, path, granularity)
        assert rowset(read_typed(spark, path).select(*TYPED_COLUMNS)) == whole


def test_dimension_key_must_be_unique(spark, tmp_path):
    path = str(tmp_path / "pop.parquet")
    spark.createDataFrame([("Yukon", 1), ("Yukon", 2)], "jurisdiction string, population long").write.parquet(path)
    with pytest.raises(ValueError, match="Yukon"):
        load_dimension(spark, path, "population", "jurisdiction")


def test_case_schema_is_the_ten_columns():
    assert [f.name for f in CASE_SCHEMA.fields] == CASE_COLUMNS


def test_csv_export_with_display_headers(spark, tmp_path):
    # made-up export in the submitting system's layout, with NA for missing values
    text = (
        "Submission.ID,Report.Date,Jurisdiction,Submitted.By,Tests.Performed,Positive.Test.Results,"
        "Percent.Positive.Test.Results,Latest.Update.Date,Notes\n"
        "7,\"2021-03-01, 08:30:00\",Yukon,Lab A,40,NA,2.5,\"2021-03-02, 09:00:00\",\n"
        "8,N/A,Yukon,Lab A,,1,NA,,\"late, resent\"\n"
    )
    (tmp_path / "feed.csv").write_text(text)
    from sitrep.sources.lab_feed import read_lab_feed, usable_rows

    raw = read_lab_feed(spark, str(tmp_path / "feed.csv"), "csv")
    rows = sorted(raw.collect(), key=lambda r: r.submission_id)
    assert rows[0].tests_performed == 40 and rows[0].positive_test_results is None
    assert rows[0].percent_positive_test_results == 2.5 and rows[1].notes == "late, resent"
    assert rows[1].tests_performed is None and rows[1].percent_positive_test_results is None
    assert usable_rows(raw).count() == 1


def test_clean_names_and_levels(spark):
    from sitrep.operators.cleaning import clean_names
    from sitrep.operators.ordering import order_by_levels

    df = spark.createDataFrame([("Yukon", 1), ("Canada", 2), ("Alberta", 3)], "`Report.Date` string, `# Deaths in LTC` long")
    assert clean_names(df).columns == ["report_date", "deaths_in_ltc"]
    ranked = order_by_levels(df.toDF("name", "n"), "name", ["Alberta", "Yukon"]).collect()
    assert {r.name: r.row_order for r in ranked} == {"Alberta": 1, "Yukon": 2, "Canada": None}
