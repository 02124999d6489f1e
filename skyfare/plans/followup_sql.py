"""DuckDB statements stating what the follow-up jobs return, as test oracles over the raw tables."""

from skyfare.plans.fares_sql import DEDUPE_SUBSCRIBERS, HISTORY_PREFIX, LOADED_PREFIX, deals_sql

FETCH_RETRY_REPORT = """
WITH calls AS (SELECT DISTINCT * FROM fetch_attempts),
requests AS (
  SELECT pull_date, home_airport, destination_airport, week, COUNT(*) AS n, COUNT_IF(error IS NULL) AS answers
  FROM calls GROUP BY 1, 2, 3, 4),
ranked AS (
  SELECT pull_date, latency_ms, row_number() OVER (PARTITION BY pull_date ORDER BY latency_ms) AS place,
         COUNT(*) OVER (PARTITION BY pull_date) AS n
  FROM calls WHERE latency_ms IS NOT NULL),
latencies AS (
  SELECT pull_date, MIN(latency_ms) FILTER (WHERE 100 * place >= 50 * n) AS p50,
         MIN(latency_ms) FILTER (WHERE 100 * place >= 95 * n) AS p95
  FROM ranked GROUP BY 1)
SELECT r.pull_date, COUNT(*) AS n_requests, SUM(r.n) AS n_calls, COUNT_IF(r.n >= 2) AS n_retried,
       COUNT_IF(answers = 0) AS n_unanswered, ANY_VALUE(p50) AS p50_latency_ms, ANY_VALUE(p95) AS p95_latency_ms
FROM requests r LEFT JOIN latencies l ON r.pull_date IS NOT DISTINCT FROM l.pull_date
GROUP BY 1"""

WEEKEND_PRICE_DROPS = LOADED_PREFIX + """,
trips AS (
  SELECT *, date_of_api_pull_key + CAST((11 - isodow(date_of_api_pull_key)) % 7 + 1 + 7 * (week - 1) AS INTEGER) AS friday
  FROM loaded)
SELECT t.requested_origin, t.requested_destination, t.friday, t.date_of_api_pull_key, t.quote_price,
       p.date_of_api_pull_key AS previous_pull, p.quote_price AS previous_price,
       p.quote_price - t.quote_price AS price_drop, t.deep_link
FROM trips t ASOF JOIN trips p
  ON t.requested_origin = p.requested_origin AND t.requested_destination = p.requested_destination
  AND t.friday = p.friday AND t.date_of_api_pull_key > p.date_of_api_pull_key
WHERE t.quote_price < p.quote_price"""

DEAL_ALERTS_BY_THRESHOLD = HISTORY_PREFIX + "," + deals_sql("history", "2026-10-01") + """,
opted AS (SELECT r.*, s.email, s.home_airport_id FROM alert_rules r JOIN subscribed_users s USING (subscriber_id)),
watched AS (
  SELECT subscriber_id, email, min_deal_value, max_price, home_airport_id AS code FROM opted
  UNION
  SELECT subscriber_id, email, min_deal_value, max_price, unnest(origins) FROM opted)
SELECT DISTINCT subscriber_id, email, deal_date, origin_airport_cd, destination_airport_cd, quote_price,
       average_price, deal_value, scored_link AS deep_link
FROM watched JOIN deals ON origin_airport_cd = code
WHERE deal_value >= min_deal_value AND (watched.max_price IS NULL OR quote_price <= watched.max_price)"""


def _leg(member: str) -> str:
    return f"json_extract_string(offer, '$.route[' || i || '].{member}')"


LOAD_FLIGHT_LEGS = LOADED_PREFIX + f""",
legs AS (
  SELECT *, unnest(range(CAST(json_array_length(offer, '$.route') AS BIGINT))) AS i FROM cur_classified WHERE status = 'ok')
SELECT pull_date AS date_of_api_pull_key, home_airport AS requested_origin, destination_airport AS requested_destination,
       week, i + 1 AS leg_no, {_leg("flyFrom")} AS leg_origin, {_leg("flyTo")} AS leg_destination,
       {_leg("airline")} AS airline, {_leg("flight_no")} AS flight_no,
       make_timestamp(CAST({_leg("dTimeUTC")} AS BIGINT) * 1000000) AS departs_at,
       make_timestamp(CAST({_leg("aTimeUTC")} AS BIGINT) * 1000000) AS arrives_at
FROM legs"""

CLEAN_ROUTE_SEED = LOADED_PREFIX + """,
messages AS (
  SELECT *, unnest(range(CAST(json_array_length(jb, '$.message') AS BIGINT))) AS i FROM cur_classified WHERE status = 'api_error'),
rejected AS (
  SELECT DISTINCT destination_airport AS code FROM messages
  WHERE json_extract_string(jb, '$.message[' || i || '].param') = 'fly_to'
    AND json_array_length(jb, '$.message[' || i || '].errors') > 0),
routes AS (
  SELECT DISTINCT home_airport, upper(token) AS destination
  FROM (SELECT home_airport, unnest(string_split(destination_airport, ' ')) AS token FROM route_seed) WHERE token <> '')
SELECT home_airport, lower(string_agg(destination, ' ' ORDER BY destination) FILTER (WHERE code IS NULL)) AS destination_airport,
       COUNT_IF(code IS NULL) AS n_kept, COUNT(code) AS n_rejected
FROM routes LEFT JOIN rejected ON destination = code
GROUP BY home_airport HAVING COUNT_IF(code IS NULL) > 0"""

WEEKEND_NEWSLETTER = HISTORY_PREFIX + "," + deals_sql("history", "2026-10-01") + f""",
subscribers AS ({DEDUPE_SUBSCRIBERS}),
trips AS (
  SELECT *, date_of_api_pull_key + CAST((11 - isodow(date_of_api_pull_key)) % 7 + 1 + 7 * (week - 1) AS INTEGER) AS friday
  FROM loaded WHERE date_of_api_pull_key BETWEEN DATE '2026-09-24' AND DATE '2026-09-30'),
offers AS (
  SELECT * FROM trips WHERE friday > DATE '2026-10-01'
  QUALIFY row_number() OVER (PARTITION BY requested_origin, requested_destination, friday ORDER BY date_of_api_pull_key DESC) = 1),
priced AS (
  SELECT t.*, average_price AS usual_price, CAST(average_price * 100 AS BIGINT) AS a, CAST(average_price * 100 AS BIGINT) - CAST(t.quote_price * 100 AS BIGINT) AS less
  FROM offers t JOIN deals USING (origin_airport_cd, destination_airport_cd)),
saved AS (
  SELECT *, CASE WHEN a <> 0 THEN CAST(CAST(sign(less) * ((200 * abs(less) + a) // (2 * a)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS saving FROM priced),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY requested_origin, friday ORDER BY saving DESC NULLS LAST, requested_destination) AS rank FROM saved)
SELECT subscriber_id, email, friday, rank, requested_destination, origin_airport_cd, destination_airport_cd, quote_price, usual_price, saving, deep_link
FROM subscribers JOIN ranked ON requested_origin = home_airport_id WHERE rank <= 3"""

ORACLES = {
    "fetch_retry_report": FETCH_RETRY_REPORT,
    "weekend_price_drops": WEEKEND_PRICE_DROPS,
    "deal_alerts_by_threshold": DEAL_ALERTS_BY_THRESHOLD,
    "load_flight_legs": LOAD_FLIGHT_LEGS,
    "weekend_newsletter": WEEKEND_NEWSLETTER,
    "clean_route_seed": CLEAN_ROUTE_SEED,
}
