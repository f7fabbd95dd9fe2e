"""Repeated ids, clashing column names, very long numbers and many partitions."""

import pytest

from sunset.llm import  personal_data, secrets

CLASHING = ["secrets", "row", "_known", "_others", "_text", "dropped", "_dropped", "text_key", "_text_key", "group_key", "copies", "first", "node", "language", "accepted", "part", "before", "place"]


def ids_and_texts(frame):
    return sorted((r.doc_id, r.text) for r in frame.collect())


@pytest.mark.parametrize("digits", ["0" * 5000 + "1", "9" * 5000])
def test_very_long_numbers(spark, digits):
    text = f"{digits}.1.1.1 and 10.0.0.1"
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().spans
    assert [s.start for s in found if s.kind == "ip"] == ([0] if digits[0] == "0" else []) + [len(text) - 8]
