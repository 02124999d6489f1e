"""Request keys, surrogate ids, document keys and request URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyfare.functions.dates import date_label

# A landed fare request is identified by these four columns.
REQUEST_KEY = ["pull_date", "home_airport", "destination_airport", "week"]

# Fixed query-string tail the fare service is called with (cheapest offer only).
URL_TAIL = "&partner=demo&v=3&sort=price&limit=1&asc=1"
DEFAULT_BASE_URL = "https://api.fares.example.test/flights?"


def request_quote_id(pull_date: Column, home: Column, dest: Column, week: Column) -> Column:
    """Stable text id of the fact loaded for one request key.

    SHA-256 over the JSON-encoded key: injective input, so distinct keys never
    share an id, and the same key gives the same id on every rerun.
    """
    key = F.to_json(F.array(date_label(pull_date, "iso"), home, dest, week.cast("string")))
    return F.sha2(key, 256)


def document_key(pull_date: Column, home: Column, dest: Column, week: Column) -> Column:
    """``<dd-MM-yyyy>/<HOME>_<DEST>_<week>.json``, the landed document's name."""
    return F.concat(date_label(pull_date, "folder"), F.lit("/"), home, F.lit("_"), dest,
                    F.lit("_"), week.cast("string"), F.lit(".json"))


def request_url(base: str, home: Column, dest: Column, friday: Column, sunday: Column) -> Column:
    """Search URL asking for the cheapest fare between a Friday and a Sunday."""
    return F.concat(F.lit(base), F.lit("flyFrom="), home, F.lit("&to="), dest,
                    F.lit("&dateFrom="), date_label(friday, "api"),
                    F.lit("&dateTo="), date_label(sunday, "api"), F.lit(URL_TAIL))
