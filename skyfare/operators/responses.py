"""Landed fare answers: current row per request, status, fare facts and rejects.

A landed row is one fetch of one request key. Retries land again, so the first
step is always to keep the current row of each key. Bodies are parsed once,
after that reduction, with an explicit narrow schema; no schema is inferred.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.functions.dates import epoch_text_to_timestamp, utc_date_key
from skyfare.functions.jsondoc import (REQUIRED_OFFER_FIELDS, RESPONSE, RESPONSE_WITH_BAGS,
                                       RESPONSE_WITH_FLIGHTS, has_member, is_direct, is_single_object)
from skyfare.functions.keys import REQUEST_KEY, request_quote_id
from skyfare.functions.money import PRICE

LANDING_COLUMNS = REQUEST_KEY + ["url", "body", "error", "landed_at"]

STATUSES = ["malformed", "api_error", "empty", "incomplete", "ok"]

FACT_COLUMNS = [
    "quote_id", "origin_airport_cd", "destination_airport_cd", "date_departure_key",
    "date_return_key", "date_arrival_key", "quote_price", "direct_flight", "quote_datetime",
    "date_of_api_pull_key", "deep_link", "requested_origin", "requested_destination", "week",
]

TIED_BUCKETS = 1 << 20

REJECT_COLUMNS = REQUEST_KEY + ["status", "error", "body", "landed_at"]


def current_responses(landed: DataFrame) -> DataFrame:
    """One row per request key: the latest landing.

    Ties on ``landed_at`` go to the greatest body (null lowest), then url and
    error, so the choice is deterministic and exact repeats collapse. Written
    as one aggregation: the partial aggregate shrinks repeated keys before the
    shuffle, and running it on its own output returns it unchanged.
    """
    latest = F.max(F.struct("landed_at", "body", "url", "error")).alias("_cur")
    return (landed.groupBy(*REQUEST_KEY).agg(latest)
            .select(*REQUEST_KEY, "_cur.url", "_cur.body", "_cur.error", "_cur.landed_at"))


def _chosen_offer(data):
    """The cheapest offer; null prices last, the first in array order on ties."""
    ranked = F.transform(data, lambda o, i: F.struct(o["price"].isNull().alias("no_price"),
                                                      o["price"].alias("price"),
                                                      i.alias("pos")))
    best = F.array_min(ranked)
    return F.get(data, best["pos"])


def classify_responses(landed: DataFrame, members=RESPONSE, all_offers: bool = False) -> DataFrame:
    """Add ``status``, ``n_offers`` and the chosen ``offer`` to every landed row.

    ``members`` is the schema of what is read from a body; ``all_offers`` adds the whole
    list as ``offers``.

    Status is the first that applies: ``malformed`` (null, empty, truncated,
    glued or not an object), ``api_error`` (a top-level ``message`` member),
    ``empty`` (``data`` missing, null or ``[]``), ``incomplete`` (the chosen
    offer lacks a required field) and ``ok``.

    Each stage is its own projection, so the validity check, the parse and
    the offer choice run once per row. The extra key scan that tells a
    ``"message": null`` member from a missing one only runs on the rare valid
    bodies whose text mentions ``"message"`` at all.
    """
    checked = landed.select("*", is_single_object(F.col("body")).alias("_valid"))
    parsed = checked.select("*", F.when(F.col("_valid"), F.from_json("body", members)).alias("_doc"))
    data = F.col("_doc.data")
    chosen = parsed.select("*", _chosen_offer(data).alias("_offer"))
    offer = F.col("_offer")
    complete = F.lit(True)
    for name in REQUIRED_OFFER_FIELDS:
        complete = complete & offer[name].isNotNull()
    mentions_message = F.col("body").contains('"message"') & has_member(F.col("body"), "message")
    status = (F.when(~F.col("_valid"), "malformed")
              .when(F.col("_doc.message").isNotNull(), "api_error")
              .when(mentions_message, "api_error")
              .when(data.isNull() | (F.size(data) == 0), "empty")
              .when(~F.coalesce(complete, F.lit(False)), "incomplete")
              .otherwise("ok"))
    staged = chosen.select("*", status.alias("status"))
    n_offers = F.when(F.col("status").isin("empty", "incomplete", "ok") & data.isNotNull(),
                      F.size(data))
    result = staged.select(
        *landed.columns, "status", n_offers.cast("int").alias("n_offers"),
        F.when(F.col("status") == "ok", offer).alias("offer"),
        F.when(F.col("status") == "api_error", F.col("_doc.message")).alias("api_message"),
        *([data.alias("offers")] if all_offers else []),
    )
    return parse_once(result)


def parse_once(df: DataFrame, passthrough=REQUEST_KEY) -> DataFrame:
    """Return ``df`` unchanged, but with derived columns behind a one-row generator.

    Catalyst pushes a filter below the projections it reads from and inlines
    their expressions into the condition; for columns derived from a JSON
    parse that would run the parse again for every reference. Filters on a
    generator's output stay above it, so callers can filter on ``status`` and
    the body is still parsed once. The ``passthrough`` columns (the request
    key) are carried beside the generator unchanged, so filters on them, such
    as a pull date, still reach the Parquet scan.
    """
    keep = [c for c in passthrough if c in df.columns]
    rest = [c for c in df.columns if c not in keep]
    return df.select(*keep, F.inline(F.array(F.struct(*rest)))).select(*df.columns)


def wall_clock(value) -> "F.Column":
    """A load time without zone, the same whatever the session time zone is."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def fact_expressions(loaded_at) -> dict:
    """Fact columns by name over a classified row; offer fields are null unless ``ok``."""
    o = F.col("offer")
    departure = utc_date_key(o["dTimeUTC"])
    return {
        "quote_id": request_quote_id(F.col("pull_date"), F.col("home_airport"),
                                     F.col("destination_airport"), F.col("week")),
        "origin_airport_cd": o["flyFrom"],
        "destination_airport_cd": o["flyTo"],
        "date_departure_key": departure,
        "date_return_key": departure,
        "date_arrival_key": utc_date_key(o["aTimeUTC"]),
        "quote_price": o["price"],
        "direct_flight": is_direct(o["route"]),
        "quote_datetime": wall_clock(loaded_at),
        "date_of_api_pull_key": F.col("pull_date"),
        "deep_link": o["deep_link"],
        "requested_origin": F.col("home_airport"),
        "requested_destination": F.col("destination_airport"),
        "week": F.col("week"),
    }


def extract_quotes(classified: DataFrame, loaded_at) -> DataFrame:
    """One fare fact per ``ok`` row, from its chosen offer.

    Day keys are UTC days of the epoch times; the return key repeats the
    departure key as the legacy table does, and the arrival key is added.
    ``loaded_at`` is one explicit load time for the whole batch.
    """
    exprs = fact_expressions(loaded_at)
    return (classified.filter(F.col("status") == "ok")
            .select(*[exprs[name].alias(name) for name in FACT_COLUMNS]))


def flight_legs(current: DataFrame) -> DataFrame:
    """One row per leg of each accepted fare, numbered from 1 in the order of travel.

    A leg's missing members are null; a fare without legs gives no row.
    """
    accepted = classify_responses(current, RESPONSE_WITH_FLIGHTS).filter(F.col("status") == "ok")
    legs = accepted.select(*REQUEST_KEY, F.posexplode("offer.route").alias("at", "leg"))
    return legs.select(
        F.col("pull_date").alias("date_of_api_pull_key"), F.col("home_airport").alias("requested_origin"),
        F.col("destination_airport").alias("requested_destination"), "week", (F.col("at") + 1).alias("leg_no"),
        F.col("leg.flyFrom").alias("leg_origin"), F.col("leg.flyTo").alias("leg_destination"),
        F.col("leg.airline").alias("airline"), F.col("leg.flight_no").alias("flight_no"),
        epoch_text_to_timestamp(F.col("leg.dTimeUTC")).alias("departs_at"),
        epoch_text_to_timestamp(F.col("leg.aTimeUTC")).alias("arrives_at"))


def fares_with_bags(current: DataFrame, bags: int = 1) -> DataFrame:
    """Per request key, the offer that is cheapest together with ``bags`` checked bags.

    An offer's bag prices are a map from a number of bags, as text, to their price together.
    Offers without that number don't sell it and don't count; a request without any offer that
    counts gives no row. Ties go to the lower bare fare, then to the first offer.
    """
    classified = classify_responses(current, RESPONSE_WITH_BAGS, all_offers=True).filter(F.col("status").isin("ok", "incomplete"))

    def priced(offer, position):
        bag = F.try_element_at(F.from_json(offer["bags_price"], "map<string,string>"), F.lit(str(bags))).try_cast(PRICE)
        return F.struct((offer["price"] + bag).cast(PRICE).alias("total_price"), offer["price"].alias("quote_price"),
                        position.alias("position"), bag.alias("bag_price"))

    totals = F.filter(F.transform("offers", priced), lambda o: o["total_price"].isNotNull())
    best = classified.select(*REQUEST_KEY, "offers", F.array_min(totals).alias("best")).filter("best IS NOT NULL")
    offer = F.get("offers", F.col("best.position"))
    return best.select(*REQUEST_KEY, offer["flyFrom"].alias("origin_airport_cd"), offer["flyTo"].alias("destination_airport_cd"),
                       "best.quote_price", "best.bag_price", "best.total_price", offer["deep_link"].alias("deep_link"))


def reject_rows(classified: DataFrame) -> DataFrame:
    """Rows that yield no fact, with the reason; bodies and errors kept as landed."""
    return classified.filter(F.col("status") != "ok").select(*REJECT_COLUMNS)


def current_outcomes(landed: DataFrame, loaded_at, rejects: bool = True) -> DataFrame:
    """Per request key, what the current row gives: its status and a fact or a reject.

    Bodies are read where they lie and only what comes out of them is shuffled, with the
    bodies of rejected rows if ``rejects`` is set. Which of several rows of one landing time
    is current depends on their whole text, though. Keys where such rows differ are rare; they
    are told by digests and worked out apart, with their bodies. Both ways split the keys by
    one of ``TIED_BUCKETS`` hash buckets, so the broadcast table of buckets stays small.
    """
    facts = fact_expressions(loaded_at)
    accepted = F.col("status") == "ok"

    def outcomes(classified: DataFrame) -> DataFrame:
        fact = F.when(accepted, F.struct(*[facts[name].alias(name) for name in FACT_COLUMNS])).alias("fact")
        kept = [F.when(~accepted, F.col(c)).alias(c) for c in ("error", "body") if rejects]
        return classified.select(*REQUEST_KEY, F.struct("landed_at", "status", fact, *kept).alias("outcome"))

    def latest(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*REQUEST_KEY).agg(F.max("outcome").alias("outcome"))

    tied = F.broadcast(_tied_buckets(landed))
    is_tied = _key_bucket() == F.col("tied")
    settled = latest(outcomes(classify_responses(landed.join(tied, is_tied, "left_anti"))))
    others = outcomes(classify_responses(current_responses(landed.join(tied, is_tied, "left_semi"))))
    return settled.unionByName(others).select(*REQUEST_KEY, "outcome.*")


def _key_bucket():
    return F.pmod(F.xxhash64(*REQUEST_KEY), F.lit(TIED_BUCKETS)).cast("int")


def _tied_buckets(landed: DataFrame) -> DataFrame:
    """Hash buckets of the keys whose latest landing time has rows that differ."""
    texts = ["body", "url", "error"]
    digest = F.xxhash64(*texts, *[F.col(c).isNull() for c in texts])
    ends = landed.select(*REQUEST_KEY, "landed_at", digest.alias("digest")).groupBy(*REQUEST_KEY).agg(
        F.max(F.struct("landed_at", "digest")).alias("high"), F.max(F.struct("landed_at", F.bitwise_not("digest").alias("digest"))).alias("low"))
    return ends.where(F.col("high.digest") != F.bitwise_not("low.digest")).select(_key_bucket().alias("tied")).distinct()


def accepted_facts(outcomes: DataFrame) -> DataFrame:
    """The fare facts among :func:`current_outcomes`."""
    return outcomes.where("status = 'ok'").select("fact.*")


def load_facts(landed: DataFrame, loaded_at) -> DataFrame:
    """Fare facts from the current landed row of every request key."""
    return accepted_facts(current_outcomes(landed, loaded_at, rejects=False))


def load_rejects(landed: DataFrame) -> DataFrame:
    """Rejected current rows; with :func:`load_facts` they cover every key once."""
    return reject_rows(classify_responses(current_responses(landed)))
