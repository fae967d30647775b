"""Printed figures and text search over made-up reports."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.operators import figures, retrieval

REPORT = """## Sales
| Month | revenue | Items sold | Items | Invoices |
|---|---|---|---|---|
| 2011-01 | £1,200.50 | 7 | 9 | 3 |
| 2011-02 | about £3 | -2 |
| 2011-13 | 1 | 1 | 1 | 1 |
text
| 2011-01 | 5 |
| Revenue | Month |
| 2011-01 | 5 |

| MONTH | Other |
| 2011-01 | 5 |"""


def test_figures_by_hand(spark):
    chunks = spark.createDataFrame([("r.md", 0, "Sales", REPORT), ("r.md", 1, "Empty", "")], "source string, chunk_pos int, section string, content string")
    monthly = spark.createDataFrame([(dt.datetime(2011, 1, 1), 4, 1200.5, 7.0)], "sale_month timestamp, invoices_count long, revenue double, items_sold double")
    got = figures.check_figures(chunks, monthly).orderBy("line_no", "measure").collect()
    assert [(r.line_no, r.sale_month.month, r.measure, r.printed, r.actual, r.correct) for r in got] == [
        (4, 1, "invoices", 3.0, 4.0, False),
        (4, 1, "items", 7.0, 7.0, True),
        (4, 1, "revenue", 1200.5, 1200.5, True),
        (5, 2, "invoices", None, None, False),
        (5, 2, "items", -2.0, None, False),
        (5, 2, "revenue", None, None, False),
    ]
    assert figures.check_figures(chunks.unionAll(chunks), monthly).count() == 12


def test_search_by_text_by_hand(spark):
    chunks = [("ffffffffffffffff", "a.md", "S", "apples and pears"), ("0000000000000001", "b.md", "S", "apples and pears"), ("8000000000000000", "c.md", "S", "trains")]
    index = spark.createDataFrame(chunks, "chunk_id string, source string, section string, content string")
    asked = spark.createDataFrame([(1, "Apples and pears"), (2, "trains"), (3, "?"), (4, None)], "question_id long, question string")
    got = retrieval.search_reports(index, asked, 2).orderBy("question_id", "rank").collect()
    assert [(r.question_id, r["rank"], r.chunk_id, r.score) for r in got] == [
        (1, 1, "0000000000000001", 1.0), (1, 2, "ffffffffffffffff", 1.0), (2, 1, "8000000000000000", 1.0), (2, 2, "0000000000000001", 0.0)]
    with pytest.raises(ValueError):
        retrieval.search_reports(index.limit(0), asked)
