"""JSON document checks and the narrow read schema of fare answers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, LongType, StringType, StructField,
                               StructType)

from skyfare.functions.money import PRICE

LEG = StructType([StructField("flyFrom", StringType()), StructField("flyTo", StringType())])

OFFER = StructType([
    StructField("flyFrom", StringType()),
    StructField("flyTo", StringType()),
    StructField("dTimeUTC", LongType()),
    StructField("aTimeUTC", LongType()),
    StructField("price", PRICE),
    StructField("deep_link", StringType()),
    StructField("route", ArrayType(LEG)),
])

API_MESSAGE = ArrayType(StructType([
    StructField("param", StringType()),
    StructField("errors", ArrayType(StringType())),
]))

# Only the members the loader reads; everything else in an answer is skipped.
RESPONSE = StructType([
    StructField("search_id", StringType()),
    StructField("currency", StringType()),
    StructField("data", ArrayType(OFFER)),
    StructField("message", API_MESSAGE),
])

# Legs with all that a traveller asks about. Every member is read as text, so that an odd
# value can't make the rest of the answer unreadable.
FLIGHT = StructType([StructField(name, StringType())
                     for name in ("flyFrom", "flyTo", "airline", "flight_no", "dTimeUTC", "aTimeUTC")])

RESPONSE_WITH_FLIGHTS = StructType([
    StructField("data", ArrayType(StructType([f for f in OFFER if f.name != "route"]
                                             + [StructField("route", ArrayType(FLIGHT))]))),
    *[f for f in RESPONSE if f.name != "data"],
])

# Offers with their bag prices, a member whose own members vary. It is kept as text here, so
# that an odd price can't make the rest of the answer unreadable.
RESPONSE_WITH_BAGS = StructType([
    StructField("data", ArrayType(StructType([*OFFER, StructField("bags_price", StringType())]))),
    *[f for f in RESPONSE if f.name != "data"],
])

# Offer fields that must all be present for a fare fact.
REQUIRED_OFFER_FIELDS = ["flyFrom", "flyTo", "dTimeUTC", "aTimeUTC", "price", "deep_link", "route"]


def is_single_object(body: Column) -> Column:
    """True when ``body`` is exactly one JSON object, white space around it allowed.

    Wrapping the text in brackets makes it a JSON array whose length is one only
    when the text holds one value; truncated text or two glued documents make
    the array invalid (null). Text that closes the array early has length one whatever
    follows, so with a second value added the length must be two. The first
    non-blank character must open an object.
    Null and zero-length bodies give false.
    """
    one_value = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    with_second = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2
    opens_object = body.rlike(r"^[ \t\n\r]*\{")
    return F.coalesce(one_value & with_second & opens_object, F.lit(False))


def has_member(body: Column, name: str) -> Column:
    """True when the top-level JSON object has a member called ``name`` (case-sensitive)."""
    return F.array_contains(F.json_object_keys(body), name)


def is_direct(route: Column) -> Column:
    """A fare is direct when its route has at most one leg (an empty route counts as direct)."""
    return F.size(route) <= 1
