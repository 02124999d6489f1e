"""Damaged answers and odd file names must neither pass as good nor stop a job."""

import os

import pytest
from pyspark.sql import functions as F

from skyfare.functions.dates import utc_date_key
from skyfare.functions.jsondoc import is_single_object


# Deliberately corrupted documents.
@pytest.mark.parametrize("body, good", [('{"a": 1}', True), ('{"a": 1}]', False), ('{"a": 1}] junk', False), ('{"a": [1]}], [2', False), (' {"a": "]"}\n', True)])
def test_text_after_a_stray_bracket_is_no_document(spark, body, good):
    assert spark.createDataFrame([(body,)], "body string").select(is_single_object(F.col("body"))).first()[0] is good


def test_huge_epochs_give_no_day(spark):
    rows = spark.createDataFrame([(0,), (9_000_000_000_000_000_000,), (-9_000_000_000_000_000_000,), (None,)], "t long").select(utc_date_key(F.col("t"))).collect()
    assert [r[0] for r in rows] == [19700101, None, None, None]
