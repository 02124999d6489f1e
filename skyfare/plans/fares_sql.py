"""DuckDB statements stating what the fare jobs return.

They run over the raw tables registered as views under their own names and
are test oracles: independent formulations of the same rules (window
functions instead of aggregates, integer cents instead of decimal division),
so a shared mistake is unlikely. Shared steps are common table expressions.
"""

# Current landed row per request key: latest landing, then greatest body.
CURRENT_CTE = """
current_rows AS (
  SELECT pull_date, home_airport, destination_airport, week, url, body, error, landed_at
  FROM (SELECT *, row_number() OVER (
          PARTITION BY pull_date, home_airport, destination_airport, week
          ORDER BY landed_at DESC, body DESC NULLS LAST, url DESC NULLS LAST, error DESC NULLS LAST) AS rn
        FROM quote_responses)
  WHERE rn = 1)"""

# Status of every row of a relation <src> with landing columns.
def classified_cte(src: str, name: str) -> str:
    """Status of every row of relation ``src``; ``jb`` is the body when it is one valid object."""
    return f"""
{name}_checked AS (
  SELECT *, row_number() OVER () AS rid,
         CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
              THEN body END AS jb
  FROM {src}),
{name}_offers AS (
  SELECT rid, i, json_extract(jb, '$.data[' || i || ']') AS o
  FROM (SELECT *, unnest(range(CAST(json_array_length(jb, '$.data') AS BIGINT))) AS i
        FROM {name}_checked WHERE json_type(jb, '$.data') = 'ARRAY')),
{name}_priced AS (
  SELECT *, TRY_CAST(json_extract_string(o, '$.price') AS DECIMAL(12,2)) AS price,
         row_number() OVER (PARTITION BY rid ORDER BY
                              TRY_CAST(json_extract_string(o, '$.price') AS DECIMAL(12,2)) IS NULL,
                              TRY_CAST(json_extract_string(o, '$.price') AS DECIMAL(12,2)), i) AS pick
  FROM {name}_offers),
{name}_chosen AS (SELECT * FROM {name}_priced WHERE pick = 1),
{name} AS (
  SELECT c.pull_date, c.home_airport, c.destination_airport, c.week, c.url, c.body, c.error, c.landed_at,
    CASE
      WHEN c.jb IS NULL THEN 'malformed'
      WHEN list_contains(json_keys(c.jb), 'message') THEN 'api_error'
      WHEN coalesce(json_type(c.jb, '$.data') <> 'ARRAY', true)
           OR json_array_length(c.jb, '$.data') = 0 THEN 'empty'
      WHEN json_extract_string(ch.o, '$.flyFrom') IS NULL OR json_extract_string(ch.o, '$.flyTo') IS NULL
        OR TRY_CAST(json_extract_string(ch.o, '$.dTimeUTC') AS BIGINT) IS NULL
        OR TRY_CAST(json_extract_string(ch.o, '$.aTimeUTC') AS BIGINT) IS NULL
        OR ch.price IS NULL OR json_extract_string(ch.o, '$.deep_link') IS NULL
        OR coalesce(json_type(ch.o, '$.route') <> 'ARRAY', true) THEN 'incomplete'
      ELSE 'ok' END AS status,
    c.jb, ch.o AS offer, ch.price AS offer_price
  FROM {name}_checked c LEFT JOIN {name}_chosen ch ON ch.rid = c.rid)"""


def _day_key(epoch: str) -> str:
    return f"CAST(strftime(DATE '1970-01-01' + CAST(floor({epoch} / 86400) AS INTEGER), '%Y%m%d') AS INTEGER)"


LOADED_FACTS_CTE = f"""
loaded AS (
  SELECT sha256(to_json([strftime(pull_date, '%Y-%m-%d'), home_airport, destination_airport,
                         CAST(week AS VARCHAR)])) AS quote_id,
    json_extract_string(offer, '$.flyFrom') AS origin_airport_cd,
    json_extract_string(offer, '$.flyTo') AS destination_airport_cd,
    {_day_key("CAST(json_extract_string(offer, '$.dTimeUTC') AS BIGINT)")} AS date_departure_key,
    {_day_key("CAST(json_extract_string(offer, '$.dTimeUTC') AS BIGINT)")} AS date_return_key,
    {_day_key("CAST(json_extract_string(offer, '$.aTimeUTC') AS BIGINT)")} AS date_arrival_key,
    offer_price AS quote_price,
    json_array_length(offer, '$.route') <= 1 AS direct_flight,
    TIMESTAMP '2026-12-01 00:00:00' AS quote_datetime,
    pull_date AS date_of_api_pull_key,
    json_extract_string(offer, '$.deep_link') AS deep_link,
    home_airport AS requested_origin, destination_airport AS requested_destination, week
  FROM cur_classified WHERE status = 'ok')"""

HISTORY_CTE = """
history AS (
  SELECT CAST(quote_id AS VARCHAR) AS quote_id, origin_airport_cd, destination_airport_cd,
         quote_price, date_of_api_pull_key, deep_link FROM quote_fact
  UNION ALL
  SELECT quote_id, origin_airport_cd, destination_airport_cd, quote_price, date_of_api_pull_key, deep_link
  FROM loaded)"""

LOADED_PREFIX = "WITH " + CURRENT_CTE + "," + classified_cte("current_rows", "cur_classified") + "," + LOADED_FACTS_CTE
HISTORY_PREFIX = LOADED_PREFIX + "," + HISTORY_CTE


def deals_sql(source: str, as_of: str, origin: str = "origin_airport_cd") -> str:
    """Deals over relation ``source`` with integer-cent rounding, as CTEs ``route_agg`` and ``deals``."""
    return f"""
route_hist AS (SELECT * FROM {source} WHERE date_of_api_pull_key < DATE '{as_of}'),
route_agg AS (
  SELECT {origin} AS o, destination_airport_cd AS d,
         SUM(CAST(quote_price * 100 AS BIGINT)) AS s, COUNT(quote_price) AS n,
         MIN(quote_price) AS min_price, MAX(quote_price) AS max_price
  FROM route_hist GROUP BY 1, 2),
route_latest AS (
  SELECT * FROM (SELECT {origin} AS o, destination_airport_cd AS d, quote_price, quote_id, deep_link,
                        row_number() OVER (PARTITION BY {origin}, destination_airport_cd
                                           ORDER BY date_of_api_pull_key DESC, quote_price, quote_id) AS rn
                 FROM route_hist) WHERE rn = 1),
route_cents AS (
  SELECT a.o, a.d, l.quote_price, l.quote_id, l.deep_link, a.min_price, a.max_price,
         (2 * a.s + a.n) // (2 * a.n) AS avg_c, CAST(l.quote_price * 100 AS BIGINT) AS p_c
  FROM route_agg a JOIN route_latest l ON a.o = l.o AND a.d = l.d),
deals AS (
  SELECT o AS origin_airport_cd, d AS destination_airport_cd, quote_price,
         CAST(CAST(avg_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS average_price,
         DATE '{as_of}' AS deal_date,
         CASE WHEN avg_c = 0 THEN NULL ELSE CAST(CAST(sign(avg_c - p_c) * ((200 * abs(avg_c - p_c) + avg_c) // (2 * avg_c))
              AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS deal_value,
         min_price, max_price, quote_id, deep_link AS scored_link
  FROM route_cents)"""


DEAL_COLS = ("origin_airport_cd, destination_airport_cd, quote_price, average_price, deal_date, deal_value, "
             "min_price, max_price")

GENERATE_DEALS = ("WITH " + deals_sql("quote_fact", "2026-06-01") + f"\nSELECT {DEAL_COLS}, quote_id FROM deals")

GENERATE_DEALS_AFTER_LOAD = (HISTORY_PREFIX + "," + deals_sql("history", "2026-10-01")
                             + f"\nSELECT {DEAL_COLS}, quote_id FROM deals")

TOP_CTE = """
top AS (
  SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY origin_airport_cd
                   ORDER BY deal_value DESC NULLS LAST, destination_airport_cd) AS INTEGER) AS rank FROM deals)
  WHERE rank <= 3)"""

TOP_DEALS_PER_ORIGIN = (HISTORY_PREFIX + "," + deals_sql("history", "2026-10-01") + "," + TOP_CTE
                        + f"\nSELECT {DEAL_COLS}, rank FROM top")

LINKED_CTE = """
linked AS (
  SELECT t.*, h.deep_link FROM top t LEFT JOIN history h
    ON h.origin_airport_cd = t.origin_airport_cd AND h.destination_airport_cd = t.destination_airport_cd
   AND h.date_of_api_pull_key = t.deal_date)"""

ATTACH_DEAL_LINKS = (HISTORY_PREFIX + "," + deals_sql("history", "2026-10-01") + "," + TOP_CTE + ","
                     + LINKED_CTE + f"\nSELECT {DEAL_COLS}, rank, deep_link FROM linked")

ENTRY_COLS = ("origin_airport_cd, destination_airport_cd, quote_price, average_price, deal_value, "
              "min_price, max_price, deep_link")


def _served(entries: str) -> str:
    return f"""
SELECT s.subscriber_id, s.email, s.home_airport_id, DATE '2026-10-01' AS deal_date,
       CAST(coalesce(e.entry, 0) AS INTEGER) AS entry,
       e.origin_airport_cd, e.destination_airport_cd, e.quote_price, e.average_price, e.deal_value,
       e.min_price, e.max_price, e.deep_link
FROM subscribed_users s LEFT JOIN {entries} e ON s.home_airport_id = e.origin_airport_cd"""


SERVE_DEALS = (HISTORY_PREFIX + "," + deals_sql("history", "2026-10-01") + "," + TOP_CTE + "," + LINKED_CTE + """,
entries AS (SELECT *, row_number() OVER (PARTITION BY origin_airport_cd ORDER BY rank, deep_link NULLS LAST) AS entry
            FROM linked)""" + _served("entries"))

SERVE_DEALS_SCORED_LINK = (HISTORY_PREFIX + "," + deals_sql("history", "2026-10-01") + "," + TOP_CTE + """,
entries AS (SELECT t.*, t.scored_link AS deep_link, t.rank AS entry FROM top t)""" + _served("entries"))

SERVE_DEALS_REQUESTED_HOME = (LOADED_PREFIX + "," + deals_sql("loaded", "2026-10-01", "requested_origin") + ","
                              + TOP_CTE + """,
entries AS (SELECT t.*, t.scored_link AS deep_link, t.rank AS entry FROM top t)""" + _served("entries"))

SUBSCRIBERS_WITHOUT_DEALS = (HISTORY_PREFIX + "," + deals_sql("history", "2026-10-01") + "," + TOP_CTE + ","
                             + LINKED_CTE + """
SELECT s.subscriber_id, s.home_airport_id,
       CASE WHEN s.home_airport_id IS NULL THEN 'no_home'
            WHEN s.home_airport_id <> upper(trim(s.home_airport_id, ' \t\n\r')) THEN 'not_trimmed_upper'
            ELSE 'no_deals' END AS reason
FROM subscribed_users s
WHERE NOT EXISTS (SELECT 1 FROM linked l WHERE l.origin_airport_cd = s.home_airport_id)""")

DEALS_FROM_ORIGIN = (HISTORY_PREFIX + "," + deals_sql("history", "2026-10-01") + """,
busiest AS (SELECT origin_airport_cd FROM deals GROUP BY 1 ORDER BY count(*) DESC, origin_airport_cd LIMIT 1)
SELECT """ + DEAL_COLS + """, quote_id FROM deals WHERE origin_airport_cd = (SELECT origin_airport_cd FROM busiest)""")

# Instants are returned as UTC wall-clock timestamps, as Spark hands them to Python in a UTC session.
DEDUPE_QUOTE_RESPONSES = ("WITH " + CURRENT_CTE + """
SELECT pull_date, home_airport, destination_airport, week, url, body, error, timezone('UTC', landed_at) AS landed_at
FROM current_rows""")

CLASSIFY_QUOTE_RESPONSES = ("WITH " + classified_cte("quote_responses", "all_classified") + """
SELECT pull_date, home_airport, destination_airport, week, timezone('UTC', landed_at) AS landed_at, status,
       CASE WHEN status IN ('empty', 'incomplete', 'ok') AND json_type(jb, '$.data') = 'ARRAY'
            THEN CAST(json_array_length(jb, '$.data') AS INTEGER) END AS n_offers
FROM all_classified""")

LOAD_QUOTE_FACTS = LOADED_PREFIX + "\nSELECT * FROM loaded"

QUOTE_REJECTS = (LOADED_PREFIX + """
SELECT pull_date, home_airport, destination_airport, week, status, error, body, timezone('UTC', landed_at) AS landed_at
FROM cur_classified WHERE status <> 'ok'""")

RESPONSE_STATUS_DAILY = (LOADED_PREFIX + """
SELECT pull_date, home_airport, status, count(*) AS n_requests FROM cur_classified GROUP BY ALL""")

API_ERROR_MESSAGES = (LOADED_PREFIX + """,
items AS (
  SELECT DISTINCT pull_date, home_airport, destination_airport, week,
         json_extract_string(m, '$.param') AS param, e AS error_text
  FROM (SELECT *, unnest(json_extract(jb, '$.message[*]')) AS m FROM cur_classified WHERE status = 'api_error') x,
       LATERAL (SELECT unnest(json_extract_string(m, '$.errors[*]')) AS e) y)
SELECT param, error_text, destination_airport, count(*) AS n_requests FROM items GROUP BY ALL""")

DUPLICATE_LANDING_REPORT = """
SELECT pull_date, home_airport, destination_airport, week, count(*) AS n_rows,
       count(DISTINCT body) + max(CASE WHEN body IS NULL THEN 1 ELSE 0 END) AS n_distinct_bodies,
       timezone('UTC', min(landed_at)) AS first_landed, timezone('UTC', max(landed_at)) AS last_landed
FROM quote_responses GROUP BY ALL HAVING count(*) >= 2"""

LATE_LANDING_REPORT = """
WITH d AS (SELECT pull_date, CAST(timezone('UTC', landed_at) AS DATE) - pull_date AS late FROM quote_responses)
SELECT pull_date, count(*) AS n_rows, count(*) FILTER (WHERE late > 0) AS n_late,
       CAST(max(CASE WHEN late > 0 THEN late ELSE 0 END) AS INTEGER) AS max_days_late
FROM d GROUP BY pull_date"""

ROUTE_PRICE_STATS = (HISTORY_PREFIX + """
SELECT origin_airport_cd, destination_airport_cd, count(quote_price) AS n_quotes,
       CAST(CAST((2 * SUM(CAST(quote_price * 100 AS BIGINT)) + count(quote_price)) // (2 * count(quote_price))
            AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS average_price,
       min(quote_price) AS min_price, max(quote_price) AS max_price,
       min(date_of_api_pull_key) AS first_pull, max(date_of_api_pull_key) AS last_pull
FROM history GROUP BY 1, 2""")

LATEST_QUOTE_PER_ROUTE = (HISTORY_PREFIX + """
SELECT origin_airport_cd, destination_airport_cd, quote_id, quote_price, date_of_api_pull_key, deep_link
FROM (SELECT *, row_number() OVER (PARTITION BY origin_airport_cd, destination_airport_cd
                                   ORDER BY date_of_api_pull_key DESC, quote_price, quote_id) AS rn
      FROM history WHERE date_of_api_pull_key < DATE '2026-10-01') WHERE rn = 1""")

ROUTE_DAILY_PRICE_SUMMARY = (LOADED_PREFIX + """
SELECT origin_airport_cd, destination_airport_cd, date_of_api_pull_key, count(quote_price) AS n_quotes,
       min(quote_price) AS min_price,
       CAST(CAST((2 * SUM(CAST(quote_price * 100 AS BIGINT)) + count(quote_price)) // (2 * count(quote_price))
            AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS avg_price,
       max(quote_price) AS max_price
FROM loaded GROUP BY 1, 2, 3""")

CHEAPEST_WEEKEND_PER_ROUTE = (LOADED_PREFIX + """
SELECT requested_origin, requested_destination, date_of_api_pull_key, week, quote_price, date_departure_key,
       deep_link, n_weeks
FROM (SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY requested_origin, requested_destination,
                                                         date_of_api_pull_key) AS n_weeks
      FROM loaded
      WINDOW w AS (PARTITION BY requested_origin, requested_destination, date_of_api_pull_key
                   ORDER BY quote_price, week)) WHERE rn = 1""")

METRO_ORIGIN_BREAKDOWN = (LOADED_PREFIX + """
SELECT requested_origin, origin_airport_cd, count(*) AS n_facts,
       count(*) / sum(count(*)) OVER (PARTITION BY requested_origin) AS share,
       requested_origin IS DISTINCT FROM origin_airport_cd AS differs
FROM loaded GROUP BY 1, 2""")

DIRECT_FLIGHT_SHARE = (LOADED_PREFIX + """
SELECT origin_airport_cd, destination_airport_cd, count(*) AS n_quotes,
       count(*) FILTER (WHERE direct_flight) AS n_direct,
       count(*) FILTER (WHERE direct_flight) / count(*) AS direct_share,
       min(quote_price) FILTER (WHERE direct_flight) AS min_direct_price,
       min(quote_price) FILTER (WHERE NOT direct_flight) AS min_other_price
FROM loaded GROUP BY 1, 2""")

ARRIVAL_DAY_SHIFT = (LOADED_PREFIX + """
SELECT origin_airport_cd, count(*) AS n_facts,
       count(*) FILTER (WHERE date_arrival_key IS DISTINCT FROM date_return_key) AS n_shifted
FROM loaded GROUP BY 1""")

DEDUPE_QUOTE_FACT = """
SELECT quote_id, origin_airport_cd, destination_airport_cd, date_departure_key, date_return_key, quote_price,
       direct_flight, quote_datetime, date_of_api_pull_key, deep_link
FROM (SELECT *, row_number() OVER (
        PARTITION BY origin_airport_cd, destination_airport_cd, date_departure_key, date_return_key, quote_price,
                     direct_flight, date_of_api_pull_key, deep_link
        ORDER BY quote_datetime, quote_id) AS rn FROM quote_fact) WHERE rn = 1"""

DEDUPE_SUBSCRIBERS = """
SELECT subscriber_id, email, upper(trim(home_airport_id, ' \t\n\r')) AS home_airport_id,
       timezone('UTC', created_at) AS created_at
FROM (SELECT subscriber_id, lower(trim(email, ' \t\n\r')) AS email, home_airport_id, created_at,
             row_number() OVER (PARTITION BY lower(trim(email, ' \t\n\r')) ORDER BY created_at, subscriber_id) AS rn
      FROM subscribed_users WHERE email IS NOT NULL) WHERE rn = 1"""

SEED_TOKENS_CTE = """
seed_tokens AS (
  SELECT home_airport, upper(tok) AS destination_airport
  FROM (SELECT home_airport, unnest(string_split(coalesce(destination_airport, ''), ' ')) AS tok FROM route_seed)
  WHERE tok <> '')"""

EXPAND_ROUTE_SEED = ("WITH " + SEED_TOKENS_CTE + """
SELECT home_airport, destination_airport, CAST(count(*) AS INTEGER) AS n_listed FROM seed_tokens GROUP BY ALL""")


def plan_sql(as_of: str) -> str:
    """The plan of one pull date as a CTE ``plan``."""
    return f"""
plan AS (
  SELECT DATE '{as_of}' AS pull_date, home_airport, destination_airport, CAST(w AS INTEGER) AS week,
         CAST(fri AS DATE) AS friday, CAST(fri + INTERVAL 2 DAY AS DATE) AS sunday,
         'https://api.fares.example.test/flights?flyFrom=' || home_airport || '&to=' || destination_airport
           || '&dateFrom=' || strftime(fri, '%d/%m/%Y') || '&dateTo=' || strftime(fri + INTERVAL 2 DAY, '%d/%m/%Y')
           || '&partner=demo&v=3&sort=price&limit=1&asc=1' AS url,
         strftime(DATE '{as_of}', '%d-%m-%Y') || '/' || home_airport || '_' || destination_airport || '_'
           || CAST(w AS VARCHAR) || '.json' AS document_key
  FROM (SELECT DISTINCT home_airport, destination_airport FROM seed_tokens) r,
       (SELECT w, DATE '{as_of}' + CAST(((4 - dayofweek(DATE '{as_of}')) % 7 + 7) % 7 + 1 + 7 * (w - 1)
                  AS INTEGER) AS fri
        FROM range(1, 5) t(w)) c)"""


PLAN_QUOTE_REQUESTS = "WITH " + SEED_TOKENS_CTE + "," + plan_sql("2026-06-01") + "\nSELECT * FROM plan"

PENDING_QUOTE_REQUESTS = ("WITH " + SEED_TOKENS_CTE + "," + plan_sql("2026-06-15") + """
SELECT * FROM plan p WHERE NOT EXISTS (
  SELECT 1 FROM quote_responses r WHERE r.pull_date = DATE '2026-06-15' AND r.home_airport = p.home_airport
    AND r.destination_airport = p.destination_airport AND r.week = p.week
    AND r.body IS NOT NULL AND length(r.body) > 0)""")

FETCH_COVERAGE_DAILY = ("WITH " + SEED_TOKENS_CTE + """,
keys AS (SELECT DISTINCT home_airport, destination_airport, CAST(w AS INTEGER) AS week
         FROM (SELECT DISTINCT home_airport, destination_airport FROM seed_tokens), range(1, 5) t(w)),
landed AS (SELECT pull_date, home_airport, destination_airport, week,
                  bool_or(body IS NOT NULL AND length(body) > 0) AS has_body
           FROM quote_responses GROUP BY ALL)
SELECT l.pull_date, (SELECT count(*) FROM keys) AS n_planned,
       count(*) FILTER (WHERE k.week IS NOT NULL AND l.has_body) AS n_landed,
       count(*) FILTER (WHERE k.week IS NOT NULL AND l.has_body) / (SELECT count(*) FROM keys) AS coverage,
       count(*) FILTER (WHERE k.week IS NULL) AS n_unplanned
FROM landed l LEFT JOIN keys k ON k.home_airport = l.home_airport
  AND k.destination_airport = l.destination_airport AND k.week = l.week
GROUP BY l.pull_date""")


def backfill_sql(first: str, last: str) -> str:
    """Deals of every day in a span, by brute force over the history, as CTE ``bf``."""
    return f"""
days AS (SELECT CAST(d AS DATE) AS deal_date FROM range(DATE '{first}', DATE '{last}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
bf_hist AS (SELECT d.deal_date, h.* FROM days d JOIN history h ON h.date_of_api_pull_key < d.deal_date),
bf_agg AS (SELECT deal_date, origin_airport_cd AS o, destination_airport_cd AS dd,
                  SUM(CAST(quote_price * 100 AS BIGINT)) AS s, COUNT(quote_price) AS n,
                  MIN(quote_price) AS min_price, MAX(quote_price) AS max_price
           FROM bf_hist GROUP BY ALL),
bf_latest AS (SELECT * FROM (SELECT deal_date, origin_airport_cd AS o, destination_airport_cd AS dd, quote_price, quote_id,
                  row_number() OVER (PARTITION BY deal_date, origin_airport_cd, destination_airport_cd
                                     ORDER BY date_of_api_pull_key DESC, quote_price, quote_id) AS rn
                  FROM bf_hist) WHERE rn = 1),
bf AS (SELECT a.deal_date, a.o, a.dd, l.quote_price, l.quote_id, a.min_price, a.max_price,
              (2 * a.s + a.n) // (2 * a.n) AS avg_c, CAST(l.quote_price * 100 AS BIGINT) AS p_c
       FROM bf_agg a JOIN bf_latest l USING (deal_date, o, dd))"""


DEAL_HISTORY_BACKFILL = (HISTORY_PREFIX + "," + backfill_sql("2026-06-01", "2026-10-28") + """
SELECT deal_date, o AS origin_airport_cd, dd AS destination_airport_cd, quote_price,
       CAST(CAST(avg_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS average_price,
       CASE WHEN avg_c = 0 THEN NULL ELSE CAST(CAST(sign(avg_c - p_c) * ((200 * abs(avg_c - p_c) + avg_c) // (2 * avg_c))
            AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS deal_value,
       min_price, max_price, quote_id
FROM bf""")

MERGE_QUOTE_FACTS = (LOADED_PREFIX + """
SELECT CAST(quote_id AS VARCHAR) AS quote_id, origin_airport_cd, destination_airport_cd, date_departure_key,
       date_return_key, CAST(NULL AS INTEGER) AS date_arrival_key, quote_price, direct_flight, quote_datetime,
       date_of_api_pull_key, deep_link, CAST(NULL AS VARCHAR) AS requested_origin,
       CAST(NULL AS VARCHAR) AS requested_destination, CAST(NULL AS INTEGER) AS week
FROM quote_fact WHERE date_of_api_pull_key NOT IN (SELECT date_of_api_pull_key FROM loaded)
UNION ALL SELECT * FROM loaded""")

STREAM_RESPONSE_STATUS_HOURLY = ("WITH " + classified_cte("quote_responses", "all_classified") + """
SELECT timezone('UTC', to_timestamp(floor(epoch(landed_at) / 3600) * 3600)) AS window_start,
       timezone('UTC', to_timestamp(floor(epoch(landed_at) / 3600) * 3600 + 3600)) AS window_end,
       status, count(*) AS n_rows
FROM all_classified GROUP BY ALL""")

ROUTE_PRICE_TREND = (HISTORY_PREFIX + """,
daily AS (SELECT origin_airport_cd, destination_airport_cd, date_of_api_pull_key AS d, min(quote_price) AS day_min
          FROM history WHERE date_of_api_pull_key < DATE '2026-10-01'
            AND date_of_api_pull_key >= DATE '2026-10-01' - INTERVAL 28 DAY GROUP BY ALL)
SELECT origin_airport_cd, destination_airport_cd, count(*) AS n_days,
       CASE WHEN count(*) >= 2 THEN round(regr_slope(CAST(day_min AS DOUBLE), CAST(d - DATE '1970-01-01' AS DOUBLE)), 6)
            END AS slope_per_day,
       arg_max(day_min, d) AS last_min_price, max(d) AS last_pull
FROM daily GROUP BY ALL""")

STALE_ROUTES_REPORT = (HISTORY_PREFIX + "," + deals_sql("history", "2026-10-01") + """,
scored AS (SELECT * FROM (SELECT origin_airport_cd AS o, destination_airport_cd AS d, date_of_api_pull_key AS p,
                 row_number() OVER (PARTITION BY origin_airport_cd, destination_airport_cd
                                    ORDER BY date_of_api_pull_key DESC, quote_price, quote_id) AS rn
           FROM history WHERE date_of_api_pull_key < DATE '2026-10-01') WHERE rn = 1)
SELECT deals.origin_airport_cd, deals.destination_airport_cd, deal_date, p AS scored_pull_date,
       CAST(deal_date - p AS INTEGER) AS age_days, quote_price, deal_value
FROM deals JOIN scored ON scored.o = deals.origin_airport_cd AND scored.d = deals.destination_airport_cd
WHERE deal_date - p > 30""")

ORACLES = {
    "route_price_trend": ROUTE_PRICE_TREND,
    "stale_routes_report": STALE_ROUTES_REPORT,
    "top_deals_per_origin": TOP_DEALS_PER_ORIGIN,
    "attach_deal_links": ATTACH_DEAL_LINKS,
    "serve_deals_scored_link": SERVE_DEALS_SCORED_LINK,
    "serve_deals_requested_home": SERVE_DEALS_REQUESTED_HOME,
    "subscribers_without_deals": SUBSCRIBERS_WITHOUT_DEALS,
    "deals_from_origin": DEALS_FROM_ORIGIN,
    "dedupe_quote_responses": DEDUPE_QUOTE_RESPONSES,
    "classify_quote_responses": CLASSIFY_QUOTE_RESPONSES,
    "response_status_daily": RESPONSE_STATUS_DAILY,
    "api_error_messages": API_ERROR_MESSAGES,
    "duplicate_landing_report": DUPLICATE_LANDING_REPORT,
    "late_landing_report": LATE_LANDING_REPORT,
    "route_price_stats": ROUTE_PRICE_STATS,
    "latest_quote_per_route": LATEST_QUOTE_PER_ROUTE,
    "route_daily_price_summary": ROUTE_DAILY_PRICE_SUMMARY,
    "cheapest_weekend_per_route": CHEAPEST_WEEKEND_PER_ROUTE,
    "metro_origin_breakdown": METRO_ORIGIN_BREAKDOWN,
    "direct_flight_share": DIRECT_FLIGHT_SHARE,
    "arrival_day_shift": ARRIVAL_DAY_SHIFT,
    "dedupe_quote_fact": DEDUPE_QUOTE_FACT,
    "dedupe_subscribers": DEDUPE_SUBSCRIBERS,
    "expand_route_seed": EXPAND_ROUTE_SEED,
    "plan_quote_requests": PLAN_QUOTE_REQUESTS,
    "pending_quote_requests": PENDING_QUOTE_REQUESTS,
    "fetch_coverage_daily": FETCH_COVERAGE_DAILY,
}
