"""DuckDB statements stating what the jobs in :mod:`skyfare.plans.watch` return, as test oracles over the raw tables."""

from skyfare.plans.fares_sql import HISTORY_PREFIX, LOADED_PREFIX, backfill_sql, classified_cte

CALL_COLUMNS = "c.pull_date, c.home_airport, c.destination_airport, c.week, c.attempt, c.started_at, c.latency_ms, c.error"

CHEAPEST_FARE_WITH_BAG = LOADED_PREFIX + """,
bagged AS (
  SELECT c.*, i, json_extract(jb, '$.data[' || i || ']') AS o
  FROM (SELECT *, unnest(range(CAST(json_array_length(jb, '$.data') AS BIGINT))) AS i FROM cur_classified WHERE status IN ('ok', 'incomplete')) c),
priced AS (
  SELECT *, TRY_CAST(json_extract_string(o, '$.price') AS DECIMAL(12,2)) AS price,
         TRY_CAST(json_extract_string(o, '$.bags_price."1"') AS DECIMAL(12,2)) AS bag FROM bagged),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pull_date, home_airport, destination_airport, week ORDER BY price + bag, price, i) AS pick
  FROM priced WHERE price IS NOT NULL AND bag IS NOT NULL)
SELECT pull_date, home_airport, destination_airport, week, json_extract_string(o, '$.flyFrom') AS origin_airport_cd,
       json_extract_string(o, '$.flyTo') AS destination_airport_cd, price AS quote_price, bag AS bag_price,
       price + bag AS total_price, json_extract_string(o, '$.deep_link') AS deep_link
FROM ranked WHERE pick = 1"""

FARE_KNOWN_AT_FETCH = "WITH " + classified_cte("quote_responses", "answers") + f""",
fares AS (
  SELECT home_airport, destination_airport, landed_at, MIN(offer_price) AS price FROM answers WHERE status = 'ok' GROUP BY 1, 2, 3),
calls AS (SELECT DISTINCT * FROM fetch_attempts)
SELECT {CALL_COLUMNS}, f.landed_at AS known_since, f.price AS known_price
FROM calls c ASOF LEFT JOIN fares f
  ON c.home_airport = f.home_airport AND c.destination_airport = f.destination_airport AND c.started_at >= f.landed_at"""

CONCURRENT_FETCHES = f"""
WITH calls AS (
  SELECT *, row_number() OVER () AS id, started_at + to_milliseconds(greatest(coalesce(latency_ms, 0), 0)) AS ended_at
  FROM (SELECT DISTINCT * FROM fetch_attempts)),
pairs AS (SELECT a.id, COUNT(*) AS n FROM calls a JOIN calls b ON a.started_at <= b.ended_at AND b.started_at <= a.ended_at GROUP BY 1)
SELECT {CALL_COLUMNS}, n - 1 AS n_overlapping FROM calls c JOIN pairs USING (id)"""

FETCH_OUTAGES = """
WITH calls AS (SELECT DISTINCT * FROM fetch_attempts),
failed AS (
  SELECT *, coalesce(started_at - lag(started_at) OVER (PARTITION BY home_airport ORDER BY started_at) > INTERVAL 10 MINUTE, true) AS opens
  FROM calls WHERE error IS NOT NULL),
numbered AS (
  SELECT *, SUM(CAST(opens AS INTEGER)) OVER (PARTITION BY home_airport ORDER BY started_at, opens DESC ROWS UNBOUNDED PRECEDING) AS outage FROM failed),
found AS (
  SELECT home_airport, MIN(started_at) AS outage_start, MAX(started_at) AS outage_end, COUNT(*) AS n_failed,
         COUNT(DISTINCT (pull_date, destination_airport, week)) AS n_requests
  FROM numbered GROUP BY home_airport, outage)
SELECT f.*, (SELECT COUNT(*) FROM calls c WHERE c.home_airport = f.home_airport AND c.error IS NULL
             AND c.started_at BETWEEN f.outage_start AND f.outage_end) AS n_answered
FROM found f"""

OLD_ROWS = """
old_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY pull_date, home_airport, destination_airport, week
                                 ORDER BY landed_at DESC, body DESC NULLS LAST, url DESC NULLS LAST, error DESC NULLS LAST) AS rn
    FROM quote_responses WHERE landed_at AT TIME ZONE 'UTC' < pull_date + INTERVAL 1 DAY)
  WHERE rn = 1)"""

_FACT = ("SELECT pull_date, home_airport, destination_airport, week, offer_price AS price, json_extract_string(offer, '$.deep_link') AS link, "
         "row(json_extract_string(offer, '$.flyFrom'), json_extract_string(offer, '$.flyTo'), CAST(json_extract_string(offer, '$.dTimeUTC') AS BIGINT) // 86400, "
         "CAST(json_extract_string(offer, '$.aTimeUTC') AS BIGINT) // 86400, json_array_length(offer, '$.route') <= 1) AS rest")

FACT_LOAD_CHANGES = LOADED_PREFIX + "," + OLD_ROWS + "," + classified_cte("old_rows", "old_classified") + f""",
o AS ({_FACT} FROM old_classified WHERE status = 'ok'),
n AS ({_FACT} FROM cur_classified WHERE status = 'ok')
SELECT pull_date AS date_of_api_pull_key, home_airport AS requested_origin, destination_airport AS requested_destination, week,
       CASE WHEN o.price IS NULL THEN 'added' WHEN n.price IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.price AS old_price, n.price AS new_price, o.link AS old_link, n.link AS new_link
FROM o FULL JOIN n USING (pull_date, home_airport, destination_airport, week)
WHERE (o.price, o.link, o.rest) IS DISTINCT FROM (n.price, n.link, n.rest)"""

WHOLE_HISTORY = LOADED_PREFIX + """,
fares AS (
  SELECT origin_airport_cd, destination_airport_cd, date_departure_key, quote_price, date_of_api_pull_key FROM quote_fact
  UNION ALL
  SELECT origin_airport_cd, destination_airport_cd, date_departure_key, quote_price, date_of_api_pull_key FROM loaded)"""

FARE_CUBE = WHOLE_HISTORY + """,
monthly AS (SELECT *, date_departure_key // 100 AS month, CAST(quote_price * 100 AS BIGINT) AS cents FROM fares)
SELECT CASE WHEN GROUPING(origin_airport_cd, destination_airport_cd, month) = 7 THEN 'all' ELSE concat_ws('+',
         CASE WHEN GROUPING(origin_airport_cd) = 0 THEN 'origin' END, CASE WHEN GROUPING(destination_airport_cd) = 0 THEN 'destination' END,
         CASE WHEN GROUPING(month) = 0 THEN 'month' END) END AS level,
       origin_airport_cd, destination_airport_cd, month, COUNT(*) AS n_quotes, MIN(quote_price) AS min_price,
       CAST((2 * SUM(cents) + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(18,0)) * 0.01 AS average_price, MAX(quote_price) AS max_price
FROM monthly GROUP BY CUBE (origin_airport_cd, destination_airport_cd, month)"""


def _median(week: int) -> str:
    """Median in cents, found by sorting the prices of one lead time; a half cent is rounded up."""
    prices = f"list_sort(list(cents) FILTER (WHERE lead = {week}))"
    middle = f"{prices}[(len({prices}) + 1) // 2] + {prices}[len({prices}) // 2 + 1]"
    return f"CAST(({middle} + 1) // 2 AS DECIMAL(18,0)) * 0.01 AS median_w{week}"


MEDIAN_FARE_BY_LEAD_TIME = WHOLE_HISTORY + f""",
timed AS (
  SELECT *, CAST(quote_price * 100 AS BIGINT) AS cents,
         CAST(try_strptime(CAST(date_departure_key AS VARCHAR), '%Y%m%d') AS DATE) - date_of_api_pull_key AS days FROM fares),
placed AS (SELECT *, CASE WHEN days >= 0 THEN least(days // 7, 4) END AS lead FROM timed)
SELECT origin_airport_cd, destination_airport_cd, COUNT(*) AS n_quotes, {", ".join(map(_median, range(5)))}
FROM placed GROUP BY 1, 2"""

def _scored(source: str) -> str:
    """Price, mean and score of every row of ``source``, which has cents ``avg_c`` and ``p_c``."""
    return f"""
  SELECT deal_date, o, dd, quote_price AS price, CAST(CAST(avg_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS average,
         CASE WHEN avg_c <> 0 THEN CAST(CAST(sign(avg_c - p_c) * ((200 * abs(avg_c - p_c) + avg_c) // (2 * avg_c)) AS DECIMAL(18,0)) * 0.01
              AS DECIMAL(12,2)) END AS value
  FROM {source}"""


# What each run day could see, worked out afresh for every day.
DEAL_RESTATEMENTS = HISTORY_PREFIX + "," + backfill_sql("2026-06-01", "2026-10-28") + "," + classified_cte("quote_responses", "answers") + f""",
aged AS (
  SELECT pull_date, home_airport, destination_airport, week, landed_at, status, offer_price AS quote_price,
         json_extract_string(offer, '$.flyFrom') AS o, json_extract_string(offer, '$.flyTo') AS dd,
         sha256(to_json([strftime(pull_date, '%Y-%m-%d'), home_airport, destination_airport, CAST(week AS VARCHAR)])) AS quote_id,
         row_number() OVER (ORDER BY landed_at, body NULLS FIRST, url NULLS FIRST, error NULLS FIRST) AS age
  FROM answers),
known AS (
  SELECT deal_date, o, dd, quote_price, quote_id, pull_date AS pull FROM (
    SELECT d.deal_date, a.*, row_number() OVER (PARTITION BY d.deal_date, pull_date, home_airport, destination_airport, week ORDER BY age DESC) AS rn
    FROM days d JOIN aged a ON a.landed_at < d.deal_date AND a.pull_date < d.deal_date)
  WHERE rn = 1 AND status = 'ok'
  UNION ALL
  SELECT d.deal_date, origin_airport_cd, destination_airport_cd, quote_price, CAST(quote_id AS VARCHAR), date_of_api_pull_key
  FROM days d JOIN quote_fact q ON q.quote_datetime < d.deal_date AND q.date_of_api_pull_key < d.deal_date),
known_deals AS (
  SELECT *, CAST(quote_price * 100 AS BIGINT) AS p_c FROM (
    SELECT deal_date, o, dd, first(quote_price ORDER BY pull DESC, quote_price, quote_id) AS quote_price,
           (2 * SUM(CAST(quote_price * 100 AS BIGINT)) + COUNT(*)) // (2 * COUNT(*)) AS avg_c
    FROM known GROUP BY deal_date, o, dd)),
before AS ({_scored("known_deals")}),
today AS ({_scored("bf")})
SELECT coalesce(b.deal_date, t.deal_date) AS deal_date, coalesce(b.o, t.o) AS origin_airport_cd, coalesce(b.dd, t.dd) AS destination_airport_cd,
       b.price AS then_price, b.average AS then_average, b.value AS then_value, t.price AS now_price, t.average AS now_average, t.value AS now_value
FROM before b FULL JOIN today t ON b.deal_date = t.deal_date AND b.o = t.o AND b.dd = t.dd
WHERE b.price IS DISTINCT FROM t.price OR b.average IS DISTINCT FROM t.average OR b.value IS DISTINCT FROM t.value"""

ORACLES = {
    "deal_restatements": DEAL_RESTATEMENTS,
    "cheapest_fare_with_bag": CHEAPEST_FARE_WITH_BAG,
    "fare_known_at_fetch": FARE_KNOWN_AT_FETCH,
    "concurrent_fetches": CONCURRENT_FETCHES,
    "fetch_outages": FETCH_OUTAGES,
    "fact_load_changes": FACT_LOAD_CHANGES,
    "fare_cube": FARE_CUBE,
    "median_fare_by_lead_time": MEDIAN_FARE_BY_LEAD_TIME,
}
