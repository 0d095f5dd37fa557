"""Alerts, forecasts, the nowcast and the document of printed cells."""

from __future__ import annotations

import datetime as dt

import pytest

from data_folders import sf_dir
from sitrep import jobs
from sitrep.plans import outlook
from sitrep.sources.lab_feed import LAB_SCHEMA, usable_rows
from sitrep.sources.tables import CASE_COLUMNS, CASE_SCHEMA

START = dt.date(2021, 3, 1)


def sheet(spark, **series):
    """Case rows of each named jurisdiction, one a day from START; None leaves a day out."""
    rows = [
        {"prname": name, "date": START + dt.timedelta(days=i), "numtoday": n}
        for name, values in series.items()
        for i, n in enumerate(values)
        if n is not None
    ]
    return spark.createDataFrame([[r.get(c) for c in CASE_COLUMNS] for r in rows + rows[:3]], CASE_SCHEMA)


def test_alert_needs_a_full_week_and_a_clear_rise(spark):
    rows = sheet(spark, A=[4] * 9 + [4, 5], B=[4, None] + [4] * 7 + [9, 9], C=[1, 2, 3, 4, 5, 6, 7, 50, 50, 10, 11])
    found = {(r.prname, (r.date - START).days): r for r in outlook.case_aberration_alerts(rows).collect()}
    assert len(found) == 32
    assert (found["A", 9].alert, found["A", 10].alert) == (False, True)
    assert (found["B", 9].baseline_days, found["B", 9].threshold, found["B", 9].alert) == (6, None, None)
    assert found["C", 9].baseline_mean == 4 and found["C", 9].threshold == pytest.approx(4 + 3 * (28 / 6) ** 0.5)
    assert found["C", 9].alert is False


def test_forecast_follows_the_trend(spark):
    rows = sheet(spark, Flat=[10] * 28, Up=[7] * 14 + [15] * 7 + [31] * 7, New=[None] * 25 + [6] * 3, Gone=[5] * 3, Down=[-4] * 28)
    found = {(r.prname, (r.date - START).days, (r.last_known - START).days): r.forecast for r in outlook.case_forecast(rows).collect()}
    assert {k[2] for k in found} == {20, 27} and len(found) == 7 * (5 + 4)
    assert all(found["Flat", day, known] == 10 for day, known in ((21, 20), (27, 20), (28, 27), (34, 27)))
    assert found["Up", 31, 27] == pytest.approx(31 * 2 ** (0.75))
    assert found["New", 28, 27] == 6 and ("New", 21, 20) not in found
    assert found["Gone", 30, 27] == 0 and found["Down", 30, 27] == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_last_weeks_value(spark, scale):
    cases = {(r.prname, r.date): r.numtoday for r in jobs.cases_plan.distinct_cases(jobs._cases(spark, sf_dir(scale))).collect()}
    found = jobs.case_forecast(spark, sf_dir(scale)).collect()
    backtest = [r for r in found if (r.prname, r.date) in cases]
    error = sum(abs(r.forecast - cases[r.prname, r.date]) for r in backtest)
    week = dt.timedelta(days=7)
    naive = sum(abs(max(cases.get((r.prname, r.date - week)) or 0, 0) - cases[r.prname, r.date]) for r in backtest)
    assert backtest and error <= naive and all(r.forecast >= 0 for r in found)


def test_nowcast_scales_by_what_arrives_in_time(spark):
    def report(i, day, updated, tests):
        return (i, f"{day}, 10:00:00", "A", "Lab", tests, tests // 10, None, updated and f"{updated}, 11:00:00", None)

    rows = [
        report(1, "2022-02-01", "2022-02-01", 60),
        report(2, "2022-02-01", "2022-02-03", 40),
        report(3, "2022-06-14", "2022-06-14", 30),
        report(3, "2022-06-14", "2022-06-14", 30),
        report(4, "2022-06-14", "2022-06-16", 25),
        report(5, "2022-06-12", "2022-06-13", 50),
        report(6, "2022-06-12", None, 99),
    ]
    found = {r.date.isoformat(): tuple(r)[1:] for r in outlook.late_report_nowcast(usable_rows(spark.createDataFrame(rows, LAB_SCHEMA)), "2022-06-15").collect()}
    assert len(found) == 28 and min(found) == "2022-05-18"
    assert found["2022-06-14"] == pytest.approx((30, 3, 0.6, 50, 5, 55, 5))
    assert found["2022-06-12"] == pytest.approx((50, 5, 1, 50, 5, 50, 5))
    assert found["2022-06-13"] == (0, 0, 0.6, 0, 0, 0, 0)


def test_document_holds_the_products_cells(spark):
    cells = jobs.brief_document(spark, sf_dir(), "2022-12-31").collect()
    found = {(c.section, c.row_order, c.header): c for c in cells}
    assert len(found) == len(cells)
    for row in jobs.situation_table(spark, sf_dir(), "2022-12-31").collect():
        values = row.asDict()
        assert found["TABLE 1", row.row_order, "Total cases"].value == values["Total cases"]
        rate = found["TABLE 1", row.row_order, "Rate of new daily infections per 100,000"]
        assert (rate.label, rate.col_order) == (row.Location, 3)
        assert rate.value == (None if values[rate.header] is None else f"{values[rate.header]:.1f}")
    recent = {(c.row_order, c.header): c.value for c in jobs.recent_cases_wide(spark, sf_dir()).collect()}
    assert recent == {k[1:]: c.value for k, c in found.items() if k[0] == "TABLE 2"}
    trends = sorted((r.date, r.measure, str(r.value)) for r in jobs.trend_series(spark, sf_dir()).collect() if r.measure == "numtoday")
    assert [t[2] for t in trends] == [found["14-DAY TREND ANALYSIS", i, "numtoday"].value for i in range(1, 15)]
    assert sum(c.section == "LTC DEATHS" for c in cells) == 3 * jobs.deaths_table(spark, sf_dir()).count()
