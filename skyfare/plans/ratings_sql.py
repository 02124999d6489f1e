"""DuckDB statements stating what the rating and text jobs return (test oracles)."""

# White space the typing rules trim: space, tab, line feed, vertical tab, form feed, carriage return.
_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

TYPED_CTE = f"""
typed AS (
  SELECT userId, movieId,
         CASE WHEN regexp_matches(trim(rating, {_WS}), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
              THEN CAST(trim(rating, {_WS}) AS DOUBLE) END AS rating,
         CASE WHEN regexp_matches("timestamp", '^[0-9]+$') THEN to_timestamp(TRY_CAST("timestamp" AS BIGINT)) END
           AS "timestamp",
         rating AS raw_rating, "timestamp" AS raw_timestamp
  FROM ratings)"""

# Instants are returned as UTC wall-clock timestamps, as Spark hands them to Python in a UTC session.
LOAD_RATINGS = "WITH " + TYPED_CTE + '\nSELECT userId, movieId, rating, timezone(\'UTC\', "timestamp") AS "timestamp" FROM typed'

RATING_STATS_BY_TITLE = ("WITH " + TYPED_CTE + """
SELECT m.title, count(t."timestamp") AS qty_ratings, avg(t.rating) AS avg_rating
FROM typed t JOIN movies m ON m.movieId = t.movieId GROUP BY m.title""")

MOST_RATED_TITLES = RATING_STATS_BY_TITLE + "\nORDER BY qty_ratings DESC, title LIMIT 10"

INVALID_RATINGS = ("WITH " + TYPED_CTE + """
SELECT userId, movieId, raw_rating AS rating, raw_timestamp AS "timestamp",
       CASE WHEN movieId NOT IN (SELECT movieId FROM movies) THEN 'unknown_movie'
            WHEN rating IS NULL THEN 'bad_rating' ELSE 'bad_timestamp' END AS reason
FROM typed
WHERE movieId NOT IN (SELECT movieId FROM movies) OR rating IS NULL OR "timestamp" IS NULL""")

TITLE_COLLISIONS = """
SELECT title, count(*) AS n_movies, list(movieId ORDER BY TRY_CAST(movieId AS DECIMAL(38,0))) AS movie_ids
FROM movies GROUP BY title HAVING count(*) >= 2"""

# Lines of each document: one final terminator dropped, then split at CRLF, CR or LF.
DOC_LINES_CTE = """
doc_lines AS (
  SELECT doc_id, CAST(generate_subscripts(parts, 1) AS INTEGER) AS line_no, unnest(parts) AS line
  FROM (SELECT doc_id, regexp_split_to_array(regexp_replace(text, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n') AS parts
        FROM documents WHERE text IS NOT NULL AND length(text) > 0))"""

LINES_CONTAINING = "WITH " + DOC_LINES_CTE + "\nSELECT doc_id, line_no, line FROM doc_lines WHERE contains(line, 'a')"

LINE_PROFILE = ("WITH " + DOC_LINES_CTE + """
SELECT count(*) AS n_lines, count(*) FILTER (WHERE contains(line, 'a')) AS n_a,
       count(*) FILTER (WHERE contains(line, 'b')) AS n_b FROM doc_lines""")

READ_HEADER_CSV = "SELECT movieId, title, genres FROM movies"

# An empty destination list is an empty CSV field, which reads back as null.
READ_ROUTE_SEED = "SELECT home_airport, nullif(destination_airport, '') AS destination_airport FROM route_seed"

LAND_QUOTE_RESPONSES = """
SELECT pull_date, home_airport, destination_airport, week, url, body, error, timezone('UTC', landed_at) AS landed_at
FROM quote_responses"""

READ_LANDING_FILES = """
SELECT pull_date, home_airport, destination_airport, week, body
FROM (SELECT *, row_number() OVER (PARTITION BY pull_date, home_airport, destination_airport, week
                                   ORDER BY landed_at DESC, body DESC NULLS LAST) AS rn FROM quote_responses)
WHERE rn = 1 AND body IS NOT NULL"""

STREAM_RATING_COUNTS = RATING_STATS_BY_TITLE

ORACLES = {
    "load_ratings": LOAD_RATINGS,
    "rating_stats_by_title": RATING_STATS_BY_TITLE,
    "most_rated_titles": MOST_RATED_TITLES,
    "invalid_ratings": INVALID_RATINGS,
    "title_collisions": TITLE_COLLISIONS,
    "lines_containing": LINES_CONTAINING,
    "line_profile": LINE_PROFILE,
    "read_header_csv": READ_HEADER_CSV,
    "stream_rating_counts": STREAM_RATING_COUNTS,
}
