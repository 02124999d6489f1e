"""Streamed de-duplication and price alerts against plain passes over all answers, whatever the batches."""

import datetime as dt
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from skyfare.operators import responses
from skyfare.streaming import answers, price_alerts

WEEK = dt.timedelta(hours=168)


def expected_alerts(spark, rows, past_fares):
    """Every route's answers looked at one landing time after another."""
    past = defaultdict(list)
    for r in past_fares.collect():
        past[r.origin_airport_cd, r.destination_airport_cd].append(r.quote_price)
    times = defaultdict(lambda: defaultdict(list))
    for r in responses.classify_responses(rows.distinct()).where("status = 'ok'").collect():
        times[r.offer.flyFrom, r.offer.flyTo][r.landed_at].append((r.offer.price, r.landed_at.date() == r.pull_date))
    found = set()
    for route, together in times.items():
        known, last = list(past[route]), None
        for at in sorted(together):
            usual = (sum(known) / len(known)).quantize(Decimal("0.01"), ROUND_HALF_UP) if known else Decimal(0)
            low = [price for price, fresh in together[at] if fresh and price < usual]
            if low and (last is None or at - last >= WEEK):
                found.add((*route, at, min(low), usual))
                last = at
            known += [price for price, _ in together[at]]
    return found


def test_answers_that_landed_together_may_come_apart():
    """Invented prices in cents; the digests are single letters."""
    week = price_alerts.SILENCE_MICROS
    state = price_alerts.RouteState()
    assert list(price_alerts.raise_alerts(state, [(0, 900, "x", "a", True, 0, 0), (9, 500, "y", "b", True, 0, 0)])) == [(9, 500, 900, "y")]
    assert list(price_alerts.raise_alerts(state, [(9, 400, "z", "c", True, 0, 0), (9, 500, "y", "b", True, 0, 0)])) == [(9, 400, 900, "z")]
    assert list(price_alerts.raise_alerts(state, [(8 + week, 1, "x", "d", True, 0, 0)])) == []
    assert list(price_alerts.raise_alerts(state, [(9 + week, 450, "x", "e", True, 0, 0)])) == []  # not below 450.25, rounded
    assert (state.n, state.cents) == (4, 900 + 500 + 400 + 1)
