"""Reloaded and streamed tables drop what no longer holds, and survive lost partitions."""

import datetime as dt
import json
import os
import types

import pytest

from skyfare import session
from skyfare.operators.facts import fare_history

LOADED_AT = dt.datetime(2026, 12, 1)
AS_OF = dt.date(2026, 10, 1)


def answer(day, hour, price=None):
    """A made-up answer for AAA to BBB with one offer, or a failed fetch where ``price`` is None."""
    offer = {"flyFrom": "AAA", "flyTo": "BBB", "dTimeUTC": 1790000000, "aTimeUTC": 1790003600, "price": price,
             "deep_link": f"https://example.org/{price}", "route": [{"flyFrom": "AAA", "flyTo": "BBB"}]}
    body, error = (None, "timeout") if price is None else (json.dumps({"search_id": "s", "data": [offer]}), None)
    return (dt.date(2026, 6, day), "AAA", "BBB", 1, "u", body, error, dt.datetime(2026, 6, day, hour))


def test_cluster_session_needs_a_shared_folder():
    conf = types.SimpleNamespace(get=lambda key, default=None: default)
    context = types.SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None, getConf=lambda: conf)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_root(types.SimpleNamespace(sparkContext=context))
