"""Lines known from earlier deliveries, kept in a folder between calls."""

import pytest

from leakguard.llm.line_dedup import drop_repeated_lines
from leakguard.session import scratch_path

SCHEMA = "doc_id long, text string"
FOOTER = "All content may be shared"


def _texts(docs):
    return {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}


@pytest.fixture(scope="module")
def deliveries(spark):
    rows = [(i, f"only document {i} holds this\n{FOOTER}\nshared by every pair {i // 2 * 2 % 12}\nshort") for i in range(60)]
    rows[7], rows[31] = (7, None), (31, "")
    return [spark.createDataFrame(rows[at:at + 12], SCHEMA) for at in range(0, 60, 12)]


def test_deliveries_one_by_one_equal_one_table(spark, deliveries):
    known, whole, tables = scratch_path(spark, "known's lines"), deliveries[0], spark.catalog.listTables()
    for later in deliveries[1:]:
        whole = whole.union(later)
    parts = {}
    for delivery in deliveries:
        parts |= _texts(drop_repeated_lines(delivery, known=known))
    assert parts == _texts(drop_repeated_lines(whole))
    assert sum(FOOTER in text for text in parts.values()) == 1
    assert spark.catalog.listTables() == tables

    again = _texts(drop_repeated_lines(deliveries[2], known=known))
    assert again == {i: parts[i] for i in again}


def test_an_empty_delivery_changes_nothing(spark, deliveries):
    known = scratch_path(spark, "known-lines")
    assert _texts(drop_repeated_lines(deliveries[0].limit(0), known=known)) == {}
    assert _texts(drop_repeated_lines(deliveries[0], known=known)) == _texts(drop_repeated_lines(deliveries[0]))
