"""Line splitting, literal search, sampling and row ids."""

from pyspark.sql import functions as F

from skyfare.operators import lines, sampling

DOCS = "doc_id bigint, text string"


def test_lines_split_on_any_terminator(spark):
    docs = spark.createDataFrame([(1, "a\r\nb\rc\nd\n"), (2, ""), (3, "x\n\n"), (4, "abc")], DOCS)
    got = [(r["doc_id"], r["line_no"], r["line"]) for r in lines.document_lines(docs).orderBy("doc_id", "line_no").collect()]
    assert got == [(1, 1, "a"), (1, 2, "b"), (1, 3, "c"), (1, 4, "d"), (3, 1, "x"), (3, 2, ""), (4, 1, "abc")]
    hits = lines.lines_containing(lines.document_lines(docs), "b").collect()
    assert sorted((r["doc_id"], r["line_no"]) for r in hits) == [(1, 2), (4, 1)]


def test_line_profile_counts_lines_not_occurrences(spark):
    df = spark.createDataFrame([("aaa",), ("ab",), ("B",), ("",)], "value string")
    r = lines.line_profile(df).first()
    assert (r["n_lines"], r["n_a"], r["n_b"]) == (4, 2, 1)


def test_keyed_sample_ignores_partitioning(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("userId"),
                                   (F.col("id") % 7).cast("string").alias("movieId"))
    a = sampling.keyed_sample(df.repartition(3), ["userId", "movieId"], 0.1)
    b = sampling.keyed_sample(df.repartition(11).orderBy(F.rand(5)), ["userId", "movieId"], 0.1)
    ka, kb = sorted(map(tuple, a.collect())), sorted(map(tuple, b.collect()))
    assert ka == kb
    n = len(ka)
    assert abs(n - 2000) <= 4 * (0.09 * 20000) ** 0.5


def test_uuid_column_is_32_hex_and_distinct(spark):
    df = sampling.with_uuid(spark.range(5000))
    ids = [r["uuid"] for r in df.collect()]
    assert len(set(ids)) == 5000 and all(len(i) == 32 and set(i) <= set("0123456789abcdef") for i in ids)


def test_bernoulli_sample_size(spark):
    n = sampling.sample_rows(spark.range(20000), 0.1, 123).count()
    assert abs(n - 2000) <= 4 * (0.09 * 20000) ** 0.5
    assert sampling.preview(spark.range(3), 10).count() == 3


def test_user_functions_as_columns(spark):
    import pandas as pd
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("long")
    def doubled(v: pd.Series) -> pd.Series:
        return v * 2

    df = spark.range(5)
    assert [r["d"] for r in sampling.with_udf(df, "d", doubled, "long", "id").collect()] == [0, 2, 4, 6, 8]
    plain = sampling.with_udf(df, "s", lambda v: f"#{v}", "string", "id").collect()
    assert [r["s"] for r in plain] == ["#0", "#1", "#2", "#3", "#4"]


def test_reshape_and_distinct(spark):
    from skyfare.operators.columns import distinct_rows, reshape_columns
    df = spark.createDataFrame([("1", "a", "x"), ("1", "a", "y")], "movieId string, title string, junk string")
    out = reshape_columns(df, rename={"title": "name"}, drop=["junk"], replace={"movieId": F.col("movieId").cast("int")})
    assert out.columns == ["movieId", "name"] and out.schema["movieId"].dataType.simpleString() == "int"
    assert distinct_rows(out, ["movieId", "name"]).count() == 1
