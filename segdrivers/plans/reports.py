"""Descriptive reports over current survey sheets: counts, rates, trends and joins.

Every report is a grouped aggregation with map-side partial aggregation, so
hot groups (the shared guest profile, a busy hub) cost nothing extra. Joins
with flights/airports broadcast the dimension only after counting it. Each
report whose result SQL can state has its reference SQL beside it (DuckDB
dialect, tables as views under their names); tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segdrivers.functions import columns as C
from segdrivers.operators.joins import join_dimension
from segdrivers.operators.prefix import cumulative_sums
from segdrivers.operators.segments import tag_nine
from segdrivers.plans.profiles import with_profile_at_submission
from segdrivers.schema import RATING_COLUMNS
from segdrivers.session import store
from segdrivers.sources.current import current_versions, first_receipts, with_typed
from segdrivers.sources.tables import read_table

FEATURES = list(RATING_COLUMNS)


def _rate(n_sat: str = "n_satisfied", n: str = "n_rows"):
    return (F.col(n_sat) / F.col(n)).alias("satisfied_rate")


def _counts(*keys):
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("label") == 1).alias("n_satisfied"),
    ]


def current(spark: SparkSession, base: str, cols=None) -> DataFrame:
    """Typed current versions (label, class_group, distance, band), narrowed to `cols` if given."""
    resp = read_table(spark, base, "survey_responses")
    cur = with_typed(current_versions(resp))
    if cols:
        cur = cur.select(*cols)
    return cur


def _unknown(c):
    return F.coalesce(F.col(c), F.lit("unknown"))


# SQL building blocks (DuckDB): current versions with typed columns.
CURRENT_SQL = r"""
WITH cur AS (
  SELECT *,
    CASE WHEN satisfaction = 'Satisfied' THEN 1 ELSE 0 END AS label,
    CASE WHEN travel_class IS NULL THEN NULL WHEN travel_class = 'Business' THEN 'Business'
         ELSE 'Economy' END AS class_group,
    CASE WHEN regexp_matches(regexp_replace(flight_distance, '^\s+|\s+$', '', 'g'),
                             '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
         THEN CAST(regexp_replace(flight_distance, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS distance
  FROM survey_responses
  QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY received_at DESC) = 1
), typed AS (
  SELECT *, CASE WHEN distance <= 3000 THEN 'short' WHEN distance > 3000 THEN 'long' END AS band
  FROM cur
)
"""

NINE_SQL = CURRENT_SQL.rstrip().rstrip(")") + r"""), seg AS (
  SELECT t.*, s.segment FROM typed t, (
    SELECT unnest(list_filter([
      'all',
      CASE WHEN class_group = 'Business' THEN 'business' WHEN class_group = 'Economy' THEN 'economy' END,
      band,
      CASE WHEN class_group IS NOT NULL AND band IS NOT NULL
           THEN band || '_' || lower(class_group) END], lambda x: x IS NOT NULL)) AS segment
  ) s
)
"""


# ---------------------------------------------------------------- satisfaction_cube

SATISFACTION_CUBE_SQL = CURRENT_SQL + """
SELECT CASE WHEN grouping(g) = 1 THEN '*' ELSE g END AS class_group,
       CASE WHEN grouping(b) = 1 THEN '*' ELSE b END AS band,
       count(*)::BIGINT AS n_rows, sum(label)::BIGINT AS n_satisfied,
       sum(label)::DOUBLE / count(*) AS satisfied_rate
FROM (SELECT coalesce(class_group, 'unknown') AS g, coalesce(band, 'unknown') AS b, label FROM typed)
GROUP BY CUBE (g, b)
"""


def satisfaction_cube(spark: SparkSession, base: str) -> DataFrame:
    """Satisfaction counts for class group x distance band with subtotals ('*') and total."""
    cur = current(spark, base).select(
        _unknown("class_group").alias("g"), _unknown("band").alias("b"), "label"
    )
    agg = cur.cube("g", "b").agg(*_counts(), F.grouping("g").alias("_gg"), F.grouping("b").alias("_gb"))
    return agg.select(
        F.when(F.col("_gg") == 1, F.lit("*")).otherwise(F.col("g")).alias("class_group"),
        F.when(F.col("_gb") == 1, F.lit("*")).otherwise(F.col("b")).alias("band"),
        "n_rows",
        "n_satisfied",
        _rate(),
    )


# ---------------------------------------------------------------- ratings per segment


def _unpivot_raw(df: DataFrame, keep) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES])
    return df.select(*keep, F.inline(pairs))


def _unpivot_numeric(df: DataFrame, keep) -> DataFrame:
    """(keep..., feature, rating) with ratings already parsed by `_numeric`."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("rating")) for f in FEATURES])
    return df.select(*keep, F.inline(pairs))


def _numeric(df: DataFrame, keep) -> DataFrame:
    """Parse the ratings once, in a projection (shared subexpressions), before any explode."""
    return df.select(*keep, *[C.rating_value(f).alias(f) for f in FEATURES])


def _nine(spark, base) -> DataFrame:
    return tag_nine(current(spark, base))


def _nine_numeric(spark, base) -> DataFrame:
    cur = _numeric(current(spark, base), ["response_id", "label", "class_group", "band"])
    return tag_nine(cur)


RATING_DISTRIBUTION_BY_SEGMENT_SQL = NINE_SQL + """
SELECT segment, feature, value, count(*)::BIGINT AS n, sum(label)::BIGINT AS n_satisfied
FROM (UNPIVOT (SELECT segment, label, """ + ", ".join(FEATURES) + """ FROM seg)
      ON """ + ", ".join(FEATURES) + """ INTO NAME feature VALUE value)
GROUP BY ALL
UNION ALL
SELECT segment, feature, NULL AS value, count(*)::BIGINT, sum(label)::BIGINT
FROM (SELECT segment, label, unnest(['""" + "','".join(FEATURES) + """']) AS feature,
             unnest([""" + ", ".join(FEATURES) + """]) AS v FROM seg) WHERE v IS NULL
GROUP BY ALL
"""


def rating_distribution_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """Count of every raw rating text (null included) per segment and rating column."""
    long = _unpivot_raw(_nine(spark, base), ["segment", "label"])
    return long.groupBy("segment", "feature", "value").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("n_satisfied")
    )


def RATING_SQL(f: str) -> str:
    """DuckDB expression: a rating text as INT when it is a whole number 0-5."""
    return (
    f"CASE WHEN regexp_matches(regexp_replace({f}, '^\\s+|\\s+$', '', 'g'), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
    f"AND CAST(regexp_replace({f}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) BETWEEN 0 AND 5 "
    f"AND CAST(regexp_replace({f}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) = "
    f"floor(CAST(regexp_replace({f}, '^\\s+|\\s+$', '', 'g') AS DOUBLE)) "
    f"THEN CAST(CAST(regexp_replace({f}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) AS INTEGER) END"
    )

SATISFACTION_BY_RATING_SQL = CURRENT_SQL + """
SELECT feature, rating, count(*)::BIGINT AS n, sum(label)::BIGINT AS n_satisfied,
       sum(label)::DOUBLE / count(*) AS satisfied_rate
FROM (SELECT label, unnest(['""" + "','".join(FEATURES) + """']) AS feature,
             unnest([""" + ", ".join(RATING_SQL(f) for f in FEATURES) + """]) AS rating FROM typed)
GROUP BY ALL
"""


def satisfaction_by_rating(spark: SparkSession, base: str) -> DataFrame:
    """Satisfaction rate at each cleaned rating point (and unreadable) of each question."""
    long = _unpivot_numeric(_numeric(current(spark, base), ["label"]), ["label"])
    return long.groupBy("feature", "rating").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("n_satisfied")
    ).withColumn("satisfied_rate", F.col("n_satisfied") / F.col("n"))


RATING_MEANS_BY_OUTCOME_SQL = NINE_SQL + """
SELECT segment, feature, label, count(*)::BIGINT AS n, avg(rating) AS mean_rating,
       stddev_samp(rating) AS stddev_rating
FROM (SELECT segment, label, unnest(['""" + "','".join(FEATURES) + """']) AS feature,
             unnest([""" + ", ".join(RATING_SQL(f) for f in FEATURES) + """]) AS rating FROM seg)
WHERE rating BETWEEN 1 AND 5
GROUP BY ALL
"""


def rating_means_by_outcome(spark: SparkSession, base: str) -> DataFrame:
    """Mean and spread of ratings 1-5 among satisfied and other passengers, per segment."""
    long = _unpivot_numeric(_nine_numeric(spark, base), ["segment", "label"]).filter(F.col("rating").between(1, 5))
    return long.groupBy("segment", "feature", "label").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("stddev_rating"),
    )


RATING_OUTCOME_CORRELATION_SQL = NINE_SQL + """
SELECT segment, feature, count(*)::BIGINT AS n,
       CASE WHEN count(*) >= 2 AND stddev_samp(rating) > 0 AND stddev_samp(label) > 0
            THEN corr(rating, label) END AS correlation
FROM (SELECT segment, label, unnest(['""" + "','".join(FEATURES) + """']) AS feature,
             unnest([""" + ", ".join(RATING_SQL(f) for f in FEATURES) + """]) AS rating FROM seg)
WHERE rating BETWEEN 1 AND 5
GROUP BY ALL
"""


def rating_outcome_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation of each rating (1-5) with the label, per segment."""
    long = _unpivot_numeric(_nine_numeric(spark, base), ["segment", "label"]).filter(F.col("rating").between(1, 5))
    r = F.col("rating").cast("double")
    y = F.col("label").cast("double")
    agg = long.groupBy("segment", "feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.corr(r, y).alias("_c"),
        F.stddev_samp(r).alias("_sr"),
        F.stddev_samp(y).alias("_sy"),
    )
    ok = (F.col("n") >= 2) & (F.col("_sr") > 0) & (F.col("_sy") > 0)
    return agg.select("segment", "feature", "n", F.when(ok, F.col("_c")).alias("correlation"))


def _questions(spark, base) -> DataFrame:
    return read_table(spark, base, "survey_questions")


CATEGORY_SCORES_SQL = NINE_SQL + """
SELECT segment, q.category, count(*)::BIGINT AS n_answers, avg(rating) AS mean_rating
FROM (SELECT segment, unnest(['""" + "','".join(FEATURES) + """']) AS feature,
             unnest([""" + ", ".join(RATING_SQL(f) for f in FEATURES) + """]) AS rating FROM seg) a
JOIN survey_questions q ON q.column_name = a.feature AND q.retired_at IS NULL
WHERE rating BETWEEN 1 AND 5
GROUP BY ALL
"""


def category_scores(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating (1-5) per question category in use, per segment."""
    active = _questions(spark, base).filter(F.col("retired_at").isNull()).select(
        F.col("column_name").alias("feature"), "category"
    )
    long = _unpivot_numeric(_nine_numeric(spark, base), ["segment"]).filter(F.col("rating").between(1, 5))
    joined = join_dimension(long, active, "feature", "inner")
    return joined.groupBy("segment", "category").agg(
        F.count(F.lit(1)).alias("n_answers"), F.avg("rating").alias("mean_rating")
    )


QUESTION_RESPONSE_COVERAGE_SQL = CURRENT_SQL + """
, a AS (
  SELECT feature, count(*) FILTER (WHERE v IN ('1','2','3','4','5'))::BIGINT AS n_answered,
         count(*) FILTER (WHERE v = '0')::BIGINT AS n_not_used,
         count(*) FILTER (WHERE v IS NULL OR v NOT IN ('0','1','2','3','4','5'))::BIGINT AS n_other
  FROM (SELECT unnest(['""" + "','".join(FEATURES) + """']) AS feature,
               unnest([""" + ", ".join(FEATURES) + """]) AS v FROM typed)
  GROUP BY feature
)
SELECT q.question_id, q.column_name, q.retired_at IS NULL AS is_active, a.feature IS NOT NULL AS has_column,
       coalesce(a.n_answered, 0)::BIGINT AS n_answered, coalesce(a.n_not_used, 0)::BIGINT AS n_not_used,
       coalesce(a.n_other, 0)::BIGINT AS n_other,
       CASE WHEN coalesce(a.n_answered + a.n_not_used + a.n_other, 0) > 0
            THEN a.n_answered::DOUBLE / (a.n_answered + a.n_not_used + a.n_other) END AS answered_share
FROM survey_questions q LEFT JOIN a ON a.feature = q.column_name
"""


def question_response_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Answered / not used / other counts of every catalogued question over current sheets."""
    long = _unpivot_raw(current(spark, base), [])
    v = F.col("value")
    per = long.groupBy("feature").agg(
        F.count_if(v.isin("1", "2", "3", "4", "5")).alias("n_answered"),
        F.count_if(v == "0").alias("n_not_used"),
        F.count_if(v.isNull() | ~v.isin("0", "1", "2", "3", "4", "5")).alias("n_other"),
    )
    q = _questions(spark, base)
    joined = q.join(F.broadcast(per), q["column_name"] == per["feature"], "left")
    total = F.col("n_answered") + F.col("n_not_used") + F.col("n_other")
    return joined.select(
        "question_id",
        "column_name",
        F.col("retired_at").isNull().alias("is_active"),
        F.col("feature").isNotNull().alias("has_column"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_answered", "n_not_used", "n_other")],
        F.when(F.coalesce(total, F.lit(0)) > 0, F.col("n_answered") / total).alias("answered_share"),
    )


# ---------------------------------------------------------------- flights and routes


def _flights(spark, base) -> DataFrame:
    return read_table(spark, base, "flights")


def _with_flights(spark, base, cur_cols, flight_cols, how="inner") -> DataFrame:
    cur = current(spark, base, cur_cols)
    fl = _flights(spark, base).select("flight_id", *flight_cols)
    return join_dimension(cur, fl, "flight_id", how, salt_key="flight_id")


SATISFACTION_BY_ROUTE_SQL = CURRENT_SQL + """
SELECT f.origin, f.dest, count(*)::BIGINT AS n_rows, sum(label)::BIGINT AS n_satisfied,
       sum(label)::DOUBLE / count(*) AS satisfied_rate, avg(f.arrival_delay_min) AS avg_arrival_delay
FROM typed t JOIN flights f ON f.flight_id = t.flight_id
GROUP BY ALL
"""


def satisfaction_by_route(spark: SparkSession, base: str) -> DataFrame:
    """Satisfaction and mean arrival delay per flown route."""
    rows = _with_flights(spark, base, ["response_id", "flight_id", "label"], ["origin", "dest", "arrival_delay_min"])
    return rows.groupBy("origin", "dest").agg(
        *_counts(), F.avg("arrival_delay_min").alias("avg_arrival_delay")
    ).select("origin", "dest", "n_rows", "n_satisfied", _rate(), "avg_arrival_delay")


DELAY_BAND_SQL = """CASE WHEN f.flight_id IS NULL THEN 'unknown' WHEN f.cancelled THEN 'cancelled'
  WHEN f.arrival_delay_min IS NULL THEN 'unknown' WHEN f.arrival_delay_min <= 15 THEN 'on_time'
  WHEN f.arrival_delay_min <= 60 THEN 'late_16_60' WHEN f.arrival_delay_min <= 180 THEN 'late_61_180'
  ELSE 'late_over_180' END"""

SATISFACTION_BY_DELAY_BAND_SQL = CURRENT_SQL + """
SELECT """ + DELAY_BAND_SQL + """ AS delay_band, coalesce(class_group, 'unknown') AS class_group,
       count(*)::BIGINT AS n_rows, sum(label)::BIGINT AS n_satisfied,
       sum(label)::DOUBLE / count(*) AS satisfied_rate
FROM typed t LEFT JOIN flights f ON f.flight_id = t.flight_id
GROUP BY ALL
"""


def satisfaction_by_delay_band(spark: SparkSession, base: str) -> DataFrame:
    """Satisfaction by arrival-delay band of the flown flight and class group."""
    from segdrivers.plans.drivers import delay_band

    rows = _with_flights(
        spark, base, ["response_id", "flight_id", "label", "class_group"],
        ["arrival_delay_min", "cancelled", F.lit(True).alias("_matched")], "left",
    )
    band = delay_band(F.col("arrival_delay_min"), F.col("cancelled"), F.coalesce("_matched", F.lit(False)))
    return rows.groupBy(band.alias("delay_band"), _unknown("class_group").alias("class_group")).agg(
        *_counts()
    ).select("delay_band", "class_group", "n_rows", "n_satisfied", _rate())


TOP_DISSATISFIED_ROUTES_SQL = CURRENT_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n_dissatisfied DESC, origin, dest) AS INTEGER) AS rank,
       origin, dest, n_dissatisfied, n_rows
FROM (SELECT f.origin, f.dest, count(*) FILTER (WHERE label = 0)::BIGINT AS n_dissatisfied,
             count(*)::BIGINT AS n_rows
      FROM typed t JOIN flights f ON f.flight_id = t.flight_id GROUP BY ALL)
QUALIFY rank <= 10
"""


def top_dissatisfied_routes(spark: SparkSession, base: str) -> DataFrame:
    """The ten routes with the most label-0 current sheets."""
    rows = _with_flights(spark, base, ["response_id", "flight_id", "label"], ["origin", "dest"])
    per = rows.groupBy("origin", "dest").agg(
        F.count_if(F.col("label") == 0).alias("n_dissatisfied"), F.count(F.lit(1)).alias("n_rows")
    )
    w = Window.orderBy(F.col("n_dissatisfied").desc(), "origin", "dest")
    # A global top-10 over a table of routes: Spark plans it as a TakeOrderedAndProject-style
    # limit per partition before the single final sort.
    top = per.orderBy(F.col("n_dissatisfied").desc(), "origin", "dest").limit(10)
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "origin", "dest", "n_dissatisfied", "n_rows"
    )


SATISFACTION_BY_FLIGHT_SQL = CURRENT_SQL + """
SELECT f.flight_id, f.flight_number, f.origin, f.dest, f.scheduled_departure, f.arrival_delay_min,
       count(*)::BIGINT AS n_rows, sum(label)::BIGINT AS n_satisfied,
       sum(label)::DOUBLE / count(*) AS satisfied_rate
FROM typed t JOIN flights f ON f.flight_id = t.flight_id
GROUP BY ALL
"""


def satisfaction_by_flight(spark: SparkSession, base: str) -> DataFrame:
    """Sheets, satisfied share and delay per flown flight."""
    per = current(spark, base, ["flight_id", "label"]).filter(F.col("flight_id").isNotNull()).groupBy(
        "flight_id"
    ).agg(*_counts())
    fl = _flights(spark, base).select(
        "flight_id", "flight_number", "origin", "dest", "scheduled_departure", "arrival_delay_min"
    )
    return fl.join(per, "flight_id").select(
        "flight_id", "flight_number", "origin", "dest", "scheduled_departure", "arrival_delay_min",
        "n_rows", "n_satisfied", _rate(),
    )


SATISFACTION_BY_HUB_SQL = CURRENT_SQL + """
SELECT a.is_hub AS from_hub, coalesce(class_group, 'unknown') AS class_group,
       coalesce(band, 'unknown') AS band, count(*)::BIGINT AS n_rows, sum(label)::BIGINT AS n_satisfied,
       sum(label)::DOUBLE / count(*) AS satisfied_rate
FROM typed t JOIN flights f ON f.flight_id = t.flight_id JOIN airports a ON a.airport_code = f.origin
GROUP BY ALL
"""


def satisfaction_by_hub(spark: SparkSession, base: str) -> DataFrame:
    """Satisfaction on flights leaving hubs versus other departures, by class group and band."""
    rows = _with_flights(spark, base, ["response_id", "flight_id", "label", "class_group", "band"], ["origin"])
    ap = read_table(spark, base, "airports").select(F.col("airport_code").alias("origin"), "is_hub")
    rows = join_dimension(rows, ap, "origin", "inner")
    return rows.groupBy(
        F.col("is_hub").alias("from_hub"), _unknown("class_group").alias("class_group"), _unknown("band").alias("band")
    ).agg(*_counts()).select("from_hub", "class_group", "band", "n_rows", "n_satisfied", _rate())


SATISFACTION_BY_CARRIER_MONTH_SQL = CURRENT_SQL + """
SELECT f.carrier, CAST(date_trunc('month', f.scheduled_departure AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*)::BIGINT AS n_rows, count(DISTINCT f.flight_id)::BIGINT AS n_flights,
       sum(label)::BIGINT AS n_satisfied, sum(label)::DOUBLE / count(*) AS satisfied_rate
FROM typed t JOIN flights f ON f.flight_id = t.flight_id
GROUP BY ALL
"""


def satisfaction_by_carrier_month(spark: SparkSession, base: str) -> DataFrame:
    """Monthly satisfaction per operating carrier, by the month the flight departed."""
    rows = _with_flights(
        spark, base, ["response_id", "flight_id", "label"], ["carrier", "scheduled_departure"]
    )
    return rows.groupBy("carrier", C.month_start("scheduled_departure").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("flight_id").alias("n_flights"),
        F.count_if(F.col("label") == 1).alias("n_satisfied"),
    ).select("carrier", "month", "n_rows", "n_flights", "n_satisfied", _rate())


REPORTED_VS_FLIGHT_DISTANCE_SQL = CURRENT_SQL + """
, s AS (
  SELECT CASE WHEN distance IS NULL THEN 'unreadable' WHEN distance = f.distance_miles THEN 'equal'
              WHEN (distance <= 3000) = (f.distance_miles <= 3000) THEN 'differs_same_band'
              ELSE 'differs_other_band' END AS status
  FROM typed t JOIN flights f ON f.flight_id = t.flight_id
)
SELECT k.status, count(s.status)::BIGINT AS n_rows
FROM (VALUES ('unreadable'), ('equal'), ('differs_same_band'), ('differs_other_band')) k(status)
LEFT JOIN s ON s.status = k.status GROUP BY k.status
"""

DISTANCE_STATUSES = ("unreadable", "equal", "differs_same_band", "differs_other_band")


def reported_vs_flight_distance(spark: SparkSession, base: str) -> DataFrame:
    """Typed distance versus the flown flight's distance, and cut-off crossings."""
    rows = _with_flights(spark, base, ["response_id", "flight_id", "distance"], ["distance_miles"])
    d, m = F.col("distance"), F.col("distance_miles")
    status = (
        F.when(d.isNull(), F.lit("unreadable"))
        .when(d == m, F.lit("equal"))
        .when((d <= 3000) == (m <= 3000), F.lit("differs_same_band"))
        .otherwise(F.lit("differs_other_band"))
    )
    per = rows.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("n_rows"))
    names = spark.createDataFrame([(s,) for s in DISTANCE_STATUSES], "status string")
    return names.join(per, "status", "left").select(
        "status", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")
    )


# ---------------------------------------------------------------- time


MONTHLY_SATISFACTION_TREND_SQL = CURRENT_SQL + """
SELECT CAST(date_trunc('month', submitted_at AT TIME ZONE 'UTC') AS DATE) AS month,
       coalesce(class_group, 'unknown') AS class_group, count(*)::BIGINT AS n_rows,
       sum(label)::BIGINT AS n_satisfied, sum(label)::DOUBLE / count(*) AS satisfied_rate
FROM typed GROUP BY ALL
"""


def monthly_satisfaction_trend(spark: SparkSession, base: str) -> DataFrame:
    """Monthly satisfaction rate by class group."""
    cur = current(spark, base, ["submitted_at", "class_group", "label"])
    return cur.groupBy(C.month_start("submitted_at").alias("month"), _unknown("class_group").alias("class_group")).agg(
        *_counts()
    ).select("month", "class_group", "n_rows", "n_satisfied", _rate())


CHANNEL_MIX_BY_MONTH_SQL = CURRENT_SQL + """
SELECT month, channel, n_rows, n_rows::DOUBLE / sum(n_rows) OVER (PARTITION BY month) AS share
FROM (SELECT CAST(date_trunc('month', submitted_at AT TIME ZONE 'UTC') AS DATE) AS month,
             coalesce(channel, 'unknown') AS channel, count(*)::BIGINT AS n_rows FROM typed GROUP BY ALL)
"""


def channel_mix_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Share of each channel among current sheets per month."""
    cur = current(spark, base, ["submitted_at", "channel"])
    per = cur.groupBy(C.month_start("submitted_at").alias("month"), _unknown("channel").alias("channel")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    # The window runs over the (month, channel) counts: bounded by months x channels.
    return per.withColumn("share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("month")))


ROLLING_SATISFACTION_28D_SQL = CURRENT_SQL + """
, d AS (SELECT CAST(submitted_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n, sum(label) AS s
        FROM typed GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
filled AS (SELECT days.day, coalesce(d.n, 0) AS n, coalesce(d.s, 0) AS s FROM days LEFT JOIN d USING (day))
SELECT day, n::BIGINT AS n_day,
       sum(n) OVER w::BIGINT AS n_28d, sum(s) OVER w::BIGINT AS n_satisfied_28d,
       CASE WHEN sum(n) OVER w > 0 THEN (sum(s) OVER w)::DOUBLE / sum(n) OVER w END AS rate_28d
FROM filled WINDOW w AS (ORDER BY day ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)
"""


def rolling_satisfaction_28d(spark: SparkSession, base: str) -> DataFrame:
    """Daily trailing 28-day satisfaction rate, every calendar day included."""
    cur = current(spark, base, ["submitted_at", "label"])
    daily = cur.groupBy(F.to_date(C.in_utc("submitted_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("s")
    )
    # One row per calendar day: the windows below run over days, not sheets.
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    full = days.join(daily, "day", "left").select(
        "day", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("s", F.lit(0)).alias("s")
    )
    w = Window.orderBy(F.unix_date("day")).rangeBetween(-27, 0)
    n28 = F.sum("n").over(w)
    s28 = F.sum("s").over(w)
    return full.select(
        "day",
        F.col("n").cast("long").alias("n_day"),
        n28.cast("long").alias("n_28d"),
        s28.cast("long").alias("n_satisfied_28d"),
        F.when(n28 > 0, s28 / n28).alias("rate_28d"),
    )


LATE_ARRIVAL_SHARE_BY_DAY_SQL = """
WITH first AS (SELECT * FROM survey_responses
  QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY received_at) = 1)
SELECT CAST(submitted_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS n_responses,
       count(*) FILTER (WHERE received_at > submitted_at + INTERVAL 24 HOUR)::BIGINT AS n_late,
       (count(*) FILTER (WHERE received_at > submitted_at + INTERVAL 24 HOUR))::DOUBLE / count(*) AS late_share
FROM first GROUP BY ALL
"""


def late_arrival_share_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Per submission day, the share of sheets whose first copy arrived over a day late."""
    first = first_receipts(
        read_table(spark, base, "survey_responses").select("response_id", "submitted_at", "received_at")
    )
    late = F.col("received_at") > F.col("submitted_at") + F.expr("INTERVAL 24 HOURS")
    return first.groupBy(F.to_date(C.in_utc("submitted_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_responses"), F.count_if(late).alias("n_late")
    ).withColumn("late_share", F.col("n_late") / F.col("n_responses"))


def response_latency_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Nearest-rank p50/p90/p99 and maximum of first-receipt latency (minutes) per channel.

    Exact at any scale: latencies are counted per distinct value and the
    running counts come from distributed cumulative sums, so no channel's
    latencies are ever gathered into one task.
    """
    first = first_receipts(
        read_table(spark, base, "survey_responses").select("response_id", "channel", "submitted_at", "received_at")
    )
    latency = (F.unix_micros("received_at") - F.unix_micros("submitted_at")) / F.lit(60_000_000.0)
    counts = store(first.groupBy(_unknown("channel").alias("channel"), latency.alias("latency")).agg(
        F.count(F.lit(1)).alias("c")
    ))
    cum = cumulative_sums(counts, ["channel"], "latency", ["c"])
    totals = counts.groupBy("channel").agg(F.sum("c").alias("n"), F.max("latency").alias("max_latency"))
    j = cum.join(F.broadcast(totals), "channel")
    # Integer arithmetic: at least pct% of the channel's sheets lie at or below the value.
    pick = {
        f"p{pct}": F.min(F.when(F.col("cum_c") * 100 >= F.lit(pct) * F.col("n"), F.col("latency")))
        for pct in (50, 90, 99)
    }
    per = j.groupBy("channel").agg(*[v.alias(k) for k, v in pick.items()])
    return totals.join(per, "channel").select("channel", "n", "p50", "p90", "p99", "max_latency")


# ---------------------------------------------------------------- passengers


PASSENGER_RESPONSE_SUMMARY_SQL = CURRENT_SQL + """
SELECT passenger_id, count(*)::BIGINT AS n_responses, sum(label)::BIGINT AS n_satisfied,
       min(submitted_at) AS first_submitted_at, max(submitted_at) AS last_submitted_at,
       count(DISTINCT flight_id)::BIGINT AS n_flights
FROM typed WHERE passenger_id IS NOT NULL GROUP BY ALL
"""


def passenger_response_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per passenger: sheets, satisfied, first/last submission and distinct flights."""
    cur = current(spark, base, ["passenger_id", "flight_id", "submitted_at", "label"]).filter(
        F.col("passenger_id").isNotNull()
    )
    return cur.groupBy("passenger_id").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count_if(F.col("label") == 1).alias("n_satisfied"),
        F.min("submitted_at").alias("first_submitted_at"),
        F.max("submitted_at").alias("last_submitted_at"),
        F.countDistinct("flight_id").alias("n_flights"),
    )


SATISFACTION_BY_RESPONSE_NUMBER_SQL = CURRENT_SQL + """
SELECT CASE WHEN rn <= 3 THEN CAST(rn AS VARCHAR) ELSE '4+' END AS bucket, count(*)::BIGINT AS n_rows,
       sum(label)::BIGINT AS n_satisfied, sum(label)::DOUBLE / count(*) AS satisfied_rate
FROM (SELECT label, row_number() OVER (PARTITION BY passenger_id ORDER BY submitted_at, response_id) AS rn
      FROM typed WHERE passenger_id IS NOT NULL)
GROUP BY ALL
"""


def satisfaction_by_response_number(spark: SparkSession, base: str) -> DataFrame:
    """Satisfaction of a passenger's 1st, 2nd, 3rd and later sheets.

    Only the first three sheets of a passenger need a number. `row_number <= 3`
    is planned with a partial group limit before the shuffle, so even the
    shared guest profile sends at most three rows per task; every other sheet
    is '4+'.
    """
    cur = current(spark, base, ["response_id", "passenger_id", "submitted_at", "label"]).filter(
        F.col("passenger_id").isNotNull()
    )
    w = Window.partitionBy("passenger_id").orderBy("submitted_at", "response_id")
    first3 = cur.select("response_id", "passenger_id", "submitted_at").withColumn(
        "rn", F.row_number().over(w)
    ).filter(F.col("rn") <= 3).select("response_id", "rn")
    numbered = cur.join(first3, "response_id", "left")
    bucket = F.when(F.col("rn").isNotNull(), F.col("rn").cast("string")).otherwise(F.lit("4+"))
    return numbered.groupBy(bucket.alias("bucket")).agg(*_counts()).select(
        "bucket", "n_rows", "n_satisfied", _rate()
    )


def _at_submission(spark, base, cols):
    cur = current(spark, base, ["response_id", "passenger_id", "submitted_at", "label", "class_group"])
    return with_profile_at_submission(cur, read_table(spark, base, "passengers"), cols)


PROFILE_AT_SUBMISSION_SQL = CURRENT_SQL + """
, hist AS (
  SELECT DISTINCT ON (passenger_id, updated_at) * FROM passengers
), prof AS (
  SELECT t.response_id, h.*
  FROM typed t JOIN hist h ON h.passenger_id = t.passenger_id AND h.updated_at <= t.submitted_at
  QUALIFY row_number() OVER (PARTITION BY t.response_id ORDER BY h.updated_at DESC) = 1
), tp AS (
  SELECT t.*, p.response_id IS NOT NULL AS has_profile, p.loyalty_tier, p.customer_type, p.birth_year,
         p.home_airport
  FROM typed t LEFT JOIN prof p ON p.response_id = t.response_id
)
"""

LOYALTY_TIER_SATISFACTION_SQL = PROFILE_AT_SUBMISSION_SQL + """
SELECT CASE WHEN NOT has_profile THEN 'unknown' ELSE coalesce(loyalty_tier, 'none') END AS tier,
       coalesce(class_group, 'unknown') AS class_group, count(*)::BIGINT AS n_rows,
       sum(label)::BIGINT AS n_satisfied, sum(label)::DOUBLE / count(*) AS satisfied_rate
FROM tp GROUP BY ALL
"""


def loyalty_tier_satisfaction(spark: SparkSession, base: str) -> DataFrame:
    """Satisfaction by loyalty tier held at submission and class group."""
    rows = _at_submission(spark, base, ["loyalty_tier"])
    tier = F.when(~F.col("has_profile"), F.lit("unknown")).otherwise(F.coalesce("loyalty_tier", F.lit("none")))
    return rows.groupBy(tier.alias("tier"), _unknown("class_group").alias("class_group")).agg(
        *_counts()
    ).select("tier", "class_group", "n_rows", "n_satisfied", _rate())


SATISFACTION_BY_AGE_BAND_SQL = PROFILE_AT_SUBMISSION_SQL + """
SELECT CASE WHEN NOT has_profile OR birth_year IS NULL THEN 'unknown'
            WHEN year(submitted_at AT TIME ZONE 'UTC') - birth_year < 0
              OR year(submitted_at AT TIME ZONE 'UTC') - birth_year > 110 THEN 'unknown'
            WHEN year(submitted_at AT TIME ZONE 'UTC') - birth_year < 25 THEN 'under_25'
            WHEN year(submitted_at AT TIME ZONE 'UTC') - birth_year < 40 THEN '25_39'
            WHEN year(submitted_at AT TIME ZONE 'UTC') - birth_year < 60 THEN '40_59'
            ELSE '60_plus' END AS age_band,
       coalesce(class_group, 'unknown') AS class_group, count(*)::BIGINT AS n_rows,
       sum(label)::BIGINT AS n_satisfied, sum(label)::DOUBLE / count(*) AS satisfied_rate
FROM tp GROUP BY ALL
"""


def satisfaction_by_age_band(spark: SparkSession, base: str) -> DataFrame:
    """Satisfaction by age band at submission (profile valid then) and class group."""
    rows = _at_submission(spark, base, ["birth_year"])
    age = F.year(C.in_utc("submitted_at")) - F.col("birth_year")
    band = (
        F.when(~F.col("has_profile") | F.col("birth_year").isNull(), F.lit("unknown"))
        .when((age < 0) | (age > 110), F.lit("unknown"))
        .when(age < 25, F.lit("under_25"))
        .when(age < 40, F.lit("25_39"))
        .when(age < 60, F.lit("40_59"))
        .otherwise(F.lit("60_plus"))
    )
    return rows.groupBy(band.alias("age_band"), _unknown("class_group").alias("class_group")).agg(
        *_counts()
    ).select("age_band", "class_group", "n_rows", "n_satisfied", _rate())


def responses_enriched(spark: SparkSession, base: str) -> DataFrame:
    """One typed row per current sheet with flight, route and the profile valid at submission; the table is written."""
    from segdrivers.plans.drivers import output_root, write_table

    cur = current(spark, base, ["response_id", "passenger_id", "flight_id", "submitted_at", "label",
                                "class_group", "distance"])
    fl = _flights(spark, base).select("flight_id", "origin", "dest", "carrier", "arrival_delay_min", "cancelled")
    rows = join_dimension(cur, fl, "flight_id", "left", salt_key="flight_id")
    rows = with_profile_at_submission(
        rows, read_table(spark, base, "passengers"), ["loyalty_tier", "customer_type", "home_airport"]
    )
    enriched = rows.select(
        "response_id", "passenger_id", "flight_id", "submitted_at", "label", "class_group", "distance",
        "origin", "dest", "carrier", "arrival_delay_min", "cancelled",
        "loyalty_tier", "customer_type", "home_airport",
    )
    return spark.read.schema(enriched.schema).parquet(write_table(enriched, output_root(spark), "responses_enriched"))


# ---------------------------------------------------------------- comments


COMMENT_LENGTH_BY_OUTCOME_SQL = NINE_SQL + """
SELECT segment, label, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE has_c)::BIGINT AS n_with_comment,
       (count(*) FILTER (WHERE has_c))::DOUBLE / count(*) AS share_with_comment,
       avg(length(comment)) FILTER (WHERE has_c) AS mean_chars
FROM (SELECT *, comment IS NOT NULL AND regexp_replace(comment, '^\\s+|\\s+$', '', 'g') <> '' AS has_c FROM seg)
GROUP BY ALL
"""


def comment_length_by_outcome(spark: SparkSession, base: str) -> DataFrame:
    """Comment frequency and mean length (code points) by segment and label."""
    rows = _nine(spark, base)
    has = F.col("comment").isNotNull() & (C.strip_text("comment") != "")
    return rows.groupBy("segment", "label").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(has).alias("n_with_comment"),
        F.avg(F.when(has, F.length("comment"))).alias("mean_chars"),
    ).select(
        "segment", "label", "n_rows", "n_with_comment",
        (F.col("n_with_comment") / F.col("n_rows")).alias("share_with_comment"), "mean_chars",
    )


# Runs of Unicode letters, combining marks and decimal digits.
TERM_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"


def comment_terms(rows: DataFrame) -> DataFrame:
    """(response_id, label, term, is_first) for every term occurrence in lower-cased comments, the first of a term in its comment marked."""
    terms = F.array_sort(F.regexp_extract_all(F.lower("comment"), F.lit(TERM_PATTERN), 0))
    sorted_terms = rows.filter(F.col("comment").isNotNull()).select("response_id", "label", terms.alias("terms"))
    marked = F.transform("terms", lambda term, i: F.struct(
        term.alias("term"), ((i == 0) | (term != F.get("terms", i - 1))).alias("is_first")))
    return sorted_terms.select("response_id", "label", F.inline(marked)).filter(F.col("term") != "")


def comment_terms_by_outcome(spark: SparkSession, base: str) -> DataFrame:
    """The fifty most frequent comment words of satisfied and of other passengers."""
    terms = comment_terms(current(spark, base, ["response_id", "label", "comment"]))
    # a sheet has one row, so its first use of a term counts the sheet; no ids are collected per term
    per = terms.groupBy("label", "term").agg(
        F.count(F.lit(1)).alias("n_occurrences"), F.count_if(F.col("is_first") & F.col("response_id").isNotNull()).alias("n_responses")
    )
    w = Window.partitionBy("label").orderBy(F.col("n_occurrences").desc(), F.col("term").asc())
    return per.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= 50).select(
        "label", "rank", "term", "n_occurrences", "n_responses"
    )


