"""Rating jobs: typing the raw export, per-title statistics and the top-titles report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.functions.dates import epoch_text_to_timestamp
from skyfare.functions.text import plain_decimal

TYPED_COLUMNS = ["userId", "movieId", "rating", "timestamp"]


def type_ratings(raw: DataFrame) -> DataFrame:
    """Typed ratings: a plain decimal rating and an epoch-seconds instant, else null.

    Rows are kept one for one, repeats and unknown movies included.
    """
    return raw.select("userId", "movieId",
                      plain_decimal(F.col("rating")).alias("rating"),
                      epoch_text_to_timestamp(F.col("timestamp")).alias("timestamp"))


def movie_totals(typed: DataFrame) -> DataFrame:
    """Per movie: timestamped rows, sum and count of ratings.

    Aggregating per movie before the join turns a movie with a large share of
    all ratings into a single row, so neither the join nor the title grouping
    sees the skew.
    """
    return typed.groupBy("movieId").agg(
        F.count("timestamp").alias("_n_ts"),
        F.sum("rating").alias("_sum"),
        F.count("rating").alias("_n_rating"),
    )


def rating_stats(typed: DataFrame, movies: DataFrame) -> DataFrame:
    """Per title: ratings with a timestamp and mean rating (null if none).

    Unknown movies drop out; movies sharing a title merge.
    """
    joined = movie_totals(typed).join(movies.select("movieId", "title"), "movieId")
    agg = joined.groupBy("title").agg(F.sum("_n_ts").alias("qty_ratings"),
                                      F.sum("_sum").alias("_sum"), F.sum("_n_rating").alias("_n"))
    return agg.select("title", F.col("qty_ratings").cast("long").alias("qty_ratings"),
                      F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n")).alias("avg_rating"))


def top_titles(stats: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` titles with most ratings, ties by title; a global top-k, no full sort."""
    return stats.orderBy(F.col("qty_ratings").desc(), F.col("title").asc()).limit(k)


def invalid_ratings(raw: DataFrame, movies: DataFrame) -> DataFrame:
    """Raw rows that fail typing or point at no movie, with the first failing reason."""
    known = movies.select("movieId").distinct().withColumn("_known", F.lit(True))
    typed = raw.select("*", plain_decimal(F.col("rating")).alias("_rating"),
                       epoch_text_to_timestamp(F.col("timestamp")).alias("_ts"))
    joined = typed.join(known, "movieId", "left")
    reason = (F.when(F.col("_known").isNull(), "unknown_movie")
              .when(F.col("_rating").isNull(), "bad_rating")
              .when(F.col("_ts").isNull(), "bad_timestamp"))
    return (joined.select("userId", "movieId", "rating", "timestamp", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def title_collisions(movies: DataFrame) -> DataFrame:
    """Titles carried by two or more movies, with their ids in numeric order."""
    ids = F.array_sort(F.collect_list(F.struct(F.col("movieId").try_cast("decimal(38,0)").alias("n"),
                                               F.col("movieId").alias("id"))))
    agg = movies.groupBy("title").agg(F.count(F.lit(1)).alias("n_movies"), ids.alias("_ids"))
    return (agg.filter(F.col("n_movies") >= 2)
            .select("title", "n_movies", F.transform("_ids", lambda x: x["id"]).alias("movie_ids")))
