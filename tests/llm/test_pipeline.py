"""The corpus pipeline on a small made-up corpus in which each stage has something to do."""

import random
from skyfare.llm import personal_data

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_redaction_keeps_columns_of_any_name(spark):
    df = spark.createDataFrame([(1, "mail a@example.org", "x", 2, 3, 4)], "doc_id long, text string, `_found` string, found int, row int, `a.b` int")
    out = personal_data.redact(df)
    assert out.columns == df.columns and tuple(out.first()) == (1, "mail <email>", "x", 2, 3, 4)
