"""Folders of CSV exports whose files differ. All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
import gzip

import pytest

from sitrep import jobs
from sitrep.sources.lab_feed import read_lab_feed


def test_feed_columns_go_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "submission_id,report_date,jurisdiction,submitted_by,tests_performed,positive_test_results\n"
        '1,"2021-03-01, 08:00:00"," Ashby ",,50,5\n'
        '2,"2021-03-02, 08:00:00","","Lab, ""A""\ntwo",NA,1\n'
    )
    reversed_columns = "﻿Positive.Test.Results,TESTS PERFORMED,Batch,Jurisdiction,Report.Date,Submission_ID\n7,70,x,Brill,2021-03-03,3\n"
    (tmp_path / "b.csv").write_text(reversed_columns)
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(reversed_columns.replace(",3\n", ",4\n").encode()))
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "_SUCCESS").write_text("")
    (tmp_path / ".hidden.csv").write_text("x\n1\n")
    rows = {r.submission_id: r for r in read_lab_feed(spark, str(tmp_path), "csv").collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert (rows[1].jurisdiction, rows[1].submitted_by, rows[1].tests_performed) == (" Ashby ", None, 50)
    assert (rows[2].jurisdiction, rows[2].submitted_by, rows[2].tests_performed) == ("", 'Lab, "A"\ntwo', None)
    for i in (3, 4):
        assert (rows[i].jurisdiction, rows[i].tests_performed, rows[i].positive_test_results, rows[i].latest_update_date) == ("Brill", 70, 7, None)
    typed = jobs.ingest_lab_exports(spark, str(tmp_path))
    assert {r.submission_id: r.report_day.day for r in typed.collect()} == {1: 1, 2: 2, 3: 3, 4: 3}


def test_a_file_that_is_no_feed_is_an_error(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("title,text\na,b\n")
    with pytest.raises(ValueError, match="submission_id"):
        read_lab_feed(spark, str(tmp_path), "csv")
