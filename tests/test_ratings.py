"""Rating typing, per-title statistics, quarantine and title collisions."""

import datetime as dt

from skyfare.operators import ratings

RAW = "userId string, movieId string, rating string, timestamp string"
MOVIES = "movieId string, title string, genres string"


def test_typing_rules(spark):
    rows = [("1", "1", "3.5", "1673903613"), ("1", "1", " 4.0 ", "0001"), ("1", "1", "four", "12x"),
            ("1", "1", "", None), ("1", "1", "3,5", "-5"), ("1", "1", "N/A", " 12"), ("1", "1", ".5", "99999999999999999999")]
    got = [(r["rating"], r["timestamp"]) for r in ratings.type_ratings(spark.createDataFrame(rows, RAW)).collect()]
    assert got[0] == (3.5, dt.datetime(2023, 1, 16, 21, 13, 33))
    assert got[1] == (4.0, dt.datetime(1970, 1, 1, 0, 0, 1))
    assert [g[0] for g in got[2:6]] == [None, None, None, None] and got[6][0] == 0.5
    assert [g[1] for g in got[2:]] == [None, None, None, None, None]


def test_stats_merge_shared_titles_and_drop_unknown_movies(spark):
    movies = spark.createDataFrame([("1", "Same (2000)", "x"), ("2", "Same (2000)", "y"), ("3", "Same (2000) ", "z")], MOVIES)
    raw = spark.createDataFrame([("u", "1", "4.0", "10"), ("u", "2", "2.0", None), ("u", "3", "bad", "10"),
                                 ("u", "9", "5.0", "10"), ("u", "1", "4.0", "10")], RAW)
    got = {r["title"]: (r["qty_ratings"], r["avg_rating"]) for r in ratings.rating_stats(ratings.type_ratings(raw), movies).collect()}
    assert got == {"Same (2000)": (2, 10.0 / 3), "Same (2000) ": (1, None)}
    top = ratings.top_titles(ratings.rating_stats(ratings.type_ratings(raw), movies), 1).collect()
    assert [r["title"] for r in top] == ["Same (2000)"]


def test_invalid_ratings_first_reason(spark):
    movies = spark.createDataFrame([("1", "T", "g")], MOVIES)
    raw = spark.createDataFrame([("u", "9", "bad", None), ("u", "1", "bad", None), ("u", "1", "3", None),
                                 ("u", "1", "3", "5"), ("u", "1", "3", "5")], RAW)
    got = [r["reason"] for r in ratings.invalid_ratings(raw, movies).collect()]
    assert sorted(got) == ["bad_rating", "bad_timestamp", "unknown_movie"]


def test_title_collisions_sorted_as_numbers(spark):
    movies = spark.createDataFrame([("10", "T", "g"), ("9", "T", "g"), ("100", "T", "g"), ("1", "U", "g")], MOVIES)
    got = ratings.title_collisions(movies).collect()
    assert [(r["title"], r["n_movies"], r["movie_ids"]) for r in got] == [("T", 3, ["9", "10", "100"])]
