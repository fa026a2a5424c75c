"""Declared schemas and fixed names of the survey tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 service-rating columns, in feature-slot order 0..13.
RATING_COLUMNS: tuple[str, ...] = (
    "time_convenience",
    "online_booking",
    "checkin",
    "online_boarding",
    "gate_location",
    "onboard_service",
    "seat_comfort",
    "leg_room",
    "cleanliness",
    "food_drink",
    "inflight_service",
    "wifi",
    "entertainment",
    "baggage",
)

# Answer columns that staff amendments may change (besides the ratings).
AMENDABLE_COLUMNS: tuple[str, ...] = (
    "channel",
    "satisfaction",
    "travel_class",
    "travel_purpose",
    "flight_distance",
    "comment",
) + RATING_COLUMNS

# The nine passenger segments: the whole table, two class groups, two
# distance bands and their four crossings.
NINE_SEGMENTS: tuple[str, ...] = (
    "all",
    "business",
    "economy",
    "short",
    "long",
    "short_business",
    "short_economy",
    "long_business",
    "long_economy",
)

# Outcome text that counts as positive, class text that counts as Business,
# and the distance cut-off between short and long haul (inclusive short).
POSITIVE_OUTCOME = "Satisfied"
BUSINESS_CLASS = "Business"
DISTANCE_CUTOFF = 3000.0

_S = T.StringType()
_L = T.LongType()
_TS = T.TimestampType()

SURVEY_RESPONSES = T.StructType(
    [
        T.StructField("response_id", _L),
        T.StructField("passenger_id", _L),
        T.StructField("flight_id", _L),
        T.StructField("submitted_at", _TS),
        T.StructField("received_at", _TS),
        T.StructField("channel", _S),
        T.StructField("satisfaction", _S),
        T.StructField("travel_class", _S),
        T.StructField("travel_purpose", _S),
        T.StructField("flight_distance", _S),
    ]
    + [T.StructField(c, _S) for c in RATING_COLUMNS]
    + [T.StructField("comment", _S)]
)

RAW_RESPONSE_COLUMNS: tuple[str, ...] = tuple(f.name for f in SURVEY_RESPONSES.fields)

PASSENGERS = T.StructType(
    [
        T.StructField("passenger_id", _L),
        T.StructField("updated_at", _TS),
        T.StructField("display_name", _S),
        T.StructField("customer_type", _S),
        T.StructField("loyalty_tier", _S),
        T.StructField("birth_year", T.IntegerType()),
        T.StructField("home_airport", _S),
    ]
)

FLIGHTS = T.StructType(
    [
        T.StructField("flight_id", _L),
        T.StructField("carrier", _S),
        T.StructField("flight_number", _S),
        T.StructField("origin", _S),
        T.StructField("dest", _S),
        T.StructField("scheduled_departure", _TS),
        T.StructField("departure_delay_min", T.IntegerType()),
        T.StructField("arrival_delay_min", T.IntegerType()),
        T.StructField("distance_miles", T.IntegerType()),
        T.StructField("aircraft", _S),
        T.StructField("cancelled", T.BooleanType()),
    ]
)

AIRPORTS = T.StructType(
    [
        T.StructField("airport_code", _S),
        T.StructField("city", _S),
        T.StructField("country", _S),
        T.StructField("is_hub", T.BooleanType()),
        T.StructField("utc_offset_min", T.IntegerType()),
    ]
)

SURVEY_QUESTIONS = T.StructType(
    [
        T.StructField("question_id", T.IntegerType()),
        T.StructField("column_name", _S),
        T.StructField("question_text", _S),
        T.StructField("category", _S),
        T.StructField("scale_min", T.IntegerType()),
        T.StructField("scale_max", T.IntegerType()),
        T.StructField("retired_at", _TS),
    ]
)

RESPONSE_AMENDMENTS = T.StructType(
    [
        T.StructField("amendment_id", _L),
        T.StructField("response_id", _L),
        T.StructField("amended_at", _TS),
        T.StructField("action", _S),
        T.StructField("column_name", _S),
        T.StructField("new_value", _S),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "survey_responses": SURVEY_RESPONSES,
    "passengers": PASSENGERS,
    "flights": FLIGHTS,
    "airports": AIRPORTS,
    "survey_questions": SURVEY_QUESTIONS,
    "response_amendments": RESPONSE_AMENDMENTS,
}

# All-text schema of the raw survey sheets as delivered in CSV files.
SURVEY_CSV = T.StructType([T.StructField(c, _S) for c in RAW_RESPONSE_COLUMNS])
