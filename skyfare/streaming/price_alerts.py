"""One alert when a route's fare falls below its usual price, then silence for a week.

The usual price is the mean over the route's stored fares and all its answers that landed
earlier. A route's state is a few numbers: sums over earlier answers, the answers of the latest
landing time, and the last alert. Answers that landed together may come in different batches, so
a cheaper one raises its alert again; readers keep the cheapest of each route and time.

Answers are expected in the order they landed. One that comes after a later answer of its route
counts towards the usual price, but raises no alert.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from skyfare import sinks
from skyfare.functions.dates import utc_date_of_timestamp
from skyfare.functions.money import PRICE
from skyfare.operators import responses
from skyfare.operators.deals import ROUTE
from skyfare.streaming.answers import row_digest
from skyfare.streaming.landing import landing_stream
from skyfare.tables import read_if_present

SILENCE_MICROS = 168 * 3600 * 1_000_000
STATE = "n long, cents long, at long, now_n long, now_cents long, seen string, alerted_now boolean, last_alert long"
RAISED = "origin_airport_cd string, destination_airport_cd string, alerted_at long, quote_cents long, usual_cents long, deep_link string"


@dataclass
class RouteState:
    """Answers before ``at``, answers at that time with their digests, and the last alert before it."""

    n: int = 0
    cents: int = 0
    at: int = -1
    now_n: int = 0
    now_cents: int = 0
    seen: str = ""
    alerted_now: bool = False
    last_alert: int = -SILENCE_MICROS

    def move_to(self, at: int) -> None:
        if at > self.at:
            last = self.at if self.alerted_now else self.last_alert
            self.__init__(self.n + self.now_n, self.cents + self.now_cents, at, last_alert=last)


def rounded_half_up(total: int, n: int) -> int:
    """``total / n`` as a whole number, halves away from zero."""
    nearest = (2 * abs(total) + n) // (2 * n)
    return nearest if total >= 0 else -nearest


def raise_alerts(state: RouteState, answers: list[tuple]) -> Iterator[tuple[int, int, int, str]]:
    """(time, price, usual price, link) of new alerts; updates ``state``.

    ``answers`` are (landed_at, cents, link, digest, fresh, past_n, past_cents), sorted by time.
    """
    for at, together in itertools.groupby(answers, key=lambda answer: answer[0]):
        state.move_to(at)
        low = []
        for _, cents, link, digest, fresh, past_n, past_cents in together:
            if at < state.at:
                state.n, state.cents = state.n + 1, state.cents + cents
            elif digest not in state.seen:
                state.seen += digest
                state.now_n, state.now_cents = state.now_n + 1, state.now_cents + cents
                known = state.n + past_n
                usual = rounded_half_up(state.cents + past_cents, known) if known else cents
                if fresh and cents < usual:
                    low.append((cents, link, usual))
        if low and at - state.last_alert >= SILENCE_MICROS:
            state.alerted_now = True
            cents, link, usual = min(low)
            yield at, cents, usual, link


def _on_route(key: tuple, frames: Iterator[pd.DataFrame], group: GroupState) -> Iterator[pd.DataFrame]:
    state = RouteState(*group.get) if group.exists else RouteState()
    answers = sorted(row for frame in frames for row in frame[["at", "cents", "deep_link", "digest", "fresh", "past_n", "past_cents"]].itertuples(index=False, name=None))
    found = [(*key, *alert) for alert in raise_alerts(state, answers)]
    group.update(astuple(state))
    if found:
        yield pd.DataFrame(found, columns=[field.split()[0] for field in RAISED.split(", ")])


def run_price_alerts(spark: SparkSession, landing_root: str, past_fares: DataFrame, target: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Drain newly landed answers and append the alerts that they raise to ``<target>/raised``.

    ``past_fares`` are static; their sums per route are stored on the first run.
    """
    past_root = f"{target}/past"
    if read_if_present(spark, past_root) is None:
        sums = past_fares.groupBy(*ROUTE).agg(F.count("quote_price").alias("past_n"), F.sum(F.col("quote_price") * 100).cast("long").alias("past_cents"))
        sinks.replace_table(sums, past_root)

    landed = landing_stream(spark, landing_root, max_files_per_trigger).select(*responses.LANDING_COLUMNS, row_digest().alias("digest"))
    ok = responses.classify_responses(landed).filter(F.col("status") == "ok")
    answers = ok.select(F.col("offer.flyFrom").alias(ROUTE[0]), F.col("offer.flyTo").alias(ROUTE[1]), F.unix_micros("landed_at").alias("at"),
                        (F.col("offer.price") * 100).cast("long").alias("cents"), F.col("offer.deep_link").alias("deep_link"), "digest",
                        (utc_date_of_timestamp(F.col("landed_at")) == F.col("pull_date")).alias("fresh"))
    answers = answers.join(spark.read.parquet(past_root), ROUTE, "left").fillna(0, ["past_n", "past_cents"])
    raised = answers.groupBy(*ROUTE).applyInPandasWithState(_on_route, RAISED, STATE, "append", GroupStateTimeout.NoTimeout)
    query = (raised.writeStream.format("parquet").option("path", f"{target}/raised").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    """One row per alert: route, time, price, usual price and link."""
    raised = spark.read.schema(RAISED).parquet(f"{target}/raised")
    cheapest = raised.groupBy(*ROUTE, "alerted_at").agg(F.min(F.struct("quote_cents", "usual_cents", "deep_link")).alias("alert"))
    return cheapest.select(*ROUTE, F.timestamp_micros("alerted_at").alias("alerted_at"),
                           *((F.col(f"alert.{name}_cents").cast("decimal(14,0)") / 100).cast(PRICE).alias(f"{name}_price") for name in ("quote", "usual")),
                           F.col("alert.deep_link").alias("deep_link"))
