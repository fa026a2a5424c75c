"""Driver-study jobs over the survey tables: each takes (spark, table folder).

These are the published entry points of the study: label, segments, split,
dictionaries, encoded vectors, per-segment fits, evaluation, rankings, the
top-five refit, the study variants (ordinal codes, training-only
dictionaries, a sampled fit) and the study over other segmentations (origin,
month, loyalty tier, travel purpose, delay band, customer type).
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segdrivers.functions import columns as C
from segdrivers.operators import dictionary as D
from segdrivers.operators import metrics as M
from segdrivers.operators.fits import LOGISTIC, SVM
from segdrivers.operators.joins import join_dimension
from segdrivers.operators.ranking import top_features
from segdrivers.operators.segments import tag_by, tag_nine
from segdrivers.plans import study as S
from segdrivers.plans.profiles import with_profile_at_submission
from segdrivers.schema import NINE_SEGMENTS, RATING_COLUMNS
from segdrivers.session import store
from segdrivers.sources.current import current_versions, with_typed
from segdrivers.sources.tables import read_table

FEATURES = list(RATING_COLUMNS)


# ---------------------------------------------------------------- outputs


def output_root(spark: SparkSession) -> str:
    """Where jobs write their result tables: `segdrivers.output.dir`, else the warehouse."""
    root = spark.conf.get("segdrivers.output.dir", None)
    if root:
        return root
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "segdrivers")


def write_table(df: DataFrame, folder: str, name: str) -> str:
    """Write a result table as Parquet, replacing an earlier run's copy."""
    path = os.path.join(folder, name)
    df.write.mode("overwrite").parquet(path)
    return path


# ---------------------------------------------------------------- inputs


def _responses(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "survey_responses")


def nine_rows(spark: SparkSession, base: str, segments=NINE_SEGMENTS, current: DataFrame | None = None) -> DataFrame:
    """Current sheets (`current`, if the caller has them) once per segment of `segments` they belong to."""
    rows = tag_nine(S.current_rows(_responses(spark, base)) if current is None else current)
    if list(segments) != list(NINE_SEGMENTS):
        rows = rows.filter(F.col("segment").isin(list(segments)))
    return rows


def in_segments(current: DataFrame, segments=NINE_SEGMENTS) -> DataFrame:
    """Current sheets with an array of those of the nine `segments` that they belong to."""
    every = C.nine_segments("class_group", "band")
    if set(segments) == set(NINE_SEGMENTS):
        return current.withColumn("segments", every)
    return current.withColumn("segments", F.filter(every, lambda s: s.isin(list(segments)))).filter(F.size("segments") > 0)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SPLIT = "substr(md5('10:' || CAST(response_id AS VARCHAR)), 1, 8) < 'b3333333'"

LABEL_RESPONSES_SQL = """
SELECT response_id, CASE WHEN satisfaction = 'Satisfied' THEN 1 ELSE 0 END AS label
FROM survey_responses
QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY received_at DESC) = 1
"""

TRAIN_TEST_SPLIT_SQL = """
SELECT response_id, """ + _SPLIT + """ AS is_train FROM (SELECT DISTINCT response_id FROM survey_responses)
"""


def _nine_sql() -> str:
    from segdrivers.plans.reports import NINE_SQL

    return NINE_SQL


SEGMENT_MEMBERSHIP_SQL = _nine_sql() + "SELECT response_id, segment FROM seg\n"

_USABLE = " AND ".join(f"{c} IS NOT NULL" for c in RATING_COLUMNS)

SEGMENT_SIZES_SQL = _nine_sql() + """
, sz AS (
  SELECT segment, count(*) AS n_rows, sum(label) AS n_satisfied,
         count(*) FILTER (WHERE """ + _USABLE + """) AS n_usable,
         count(*) FILTER (WHERE """ + _USABLE + " AND " + _SPLIT + """) AS n_train,
         count(*) FILTER (WHERE """ + _USABLE + " AND " + _SPLIT + """ AND label = 1) AS n_train_satisfied
  FROM seg GROUP BY segment
)
SELECT k.segment, coalesce(n_rows, 0)::BIGINT AS n_rows, coalesce(n_satisfied, 0)::BIGINT AS n_satisfied,
       coalesce(n_usable, 0)::BIGINT AS n_usable, coalesce(n_train, 0)::BIGINT AS n_train,
       coalesce(n_train_satisfied, 0)::BIGINT AS n_train_satisfied
FROM (SELECT unnest(['""" + "','".join(NINE_SEGMENTS) + """']) AS segment) k LEFT JOIN sz USING (segment)
"""

_DICTIONARY_CTE = """
, usable AS (SELECT * FROM seg WHERE """ + _USABLE + """),
counts AS (
  SELECT segment, feature, value, count(*) AS n
  FROM (UNPIVOT (SELECT segment, """ + ", ".join(RATING_COLUMNS) + """ FROM usable)
        ON """ + ", ".join(RATING_COLUMNS) + """ INTO NAME feature VALUE value)
  GROUP BY ALL
), dict AS (
  SELECT segment, feature, value, n::BIGINT AS n,
         CAST(row_number() OVER (PARTITION BY segment, feature ORDER BY n DESC, value) - 1 AS INTEGER) AS idx
  FROM counts
)
"""

SEGMENT_DICTIONARIES_SQL = _nine_sql() + _DICTIONARY_CTE + "SELECT * FROM dict\n"

DICTIONARY_CODE_CONFLICTS_SQL = _nine_sql() + _DICTIONARY_CTE + """
SELECT feature, value, CAST(count(*) AS INTEGER) AS n_segments, min(idx) AS min_idx, max(idx) AS max_idx
FROM dict GROUP BY feature, value HAVING count(*) >= 2 AND min(idx) <> max(idx)
"""


# ---------------------------------------------------------------- basics


def label_responses(spark: SparkSession, base: str) -> DataFrame:
    """0/1 outcome of every current sheet: 1 for exactly 'Satisfied'."""
    cur = current_versions(_responses(spark, base).select("response_id", "received_at", "satisfaction"))
    return cur.select("response_id", C.label("satisfaction").alias("label"))


def train_test_split(spark: SparkSession, base: str) -> DataFrame:
    """Keyed 70/30 split flag of every distinct response_id."""
    ids = _responses(spark, base).select("response_id").distinct()
    return ids.select("response_id", C.is_train("response_id").alias("is_train"))


def segment_membership(spark: SparkSession, base: str) -> DataFrame:
    """(response_id, segment) for the nine segments of every current sheet."""
    return nine_rows(spark, base).select("response_id", "segment")


def segment_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Sheets, satisfied, usable, training and satisfied training sheets per segment."""
    rows = nine_rows(spark, base)
    usable = C.all_present(FEATURES)
    sizes = rows.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("label") == 1).alias("n_satisfied"),
        F.count_if(usable).alias("n_usable"),
        F.count_if(usable & F.col("is_train")).alias("n_train"),
        F.count_if(usable & F.col("is_train") & (F.col("label") == 1)).alias("n_train_satisfied"),
    )
    names = spark.createDataFrame([(s,) for s in NINE_SEGMENTS], "segment string")
    return names.join(sizes, "segment", "left").select(
        "segment",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("n_rows", "n_satisfied", "n_usable", "n_train", "n_train_satisfied")],
    )


def segment_dictionaries(spark: SparkSession, base: str) -> DataFrame:
    """Frequency-ranked code of each rating text per segment and rating column (written)."""
    rows = nine_rows(spark, base).filter(C.all_present(FEATURES))
    dictionary = D.fit_dictionaries(rows, FEATURES).withColumn("n", F.col("n").cast("long"))
    path = write_table(dictionary, output_root(spark), "dictionary")
    return spark.read.parquet(path)


def dictionary_code_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Rating texts coded differently in different segments."""
    rows = nine_rows(spark, base).filter(C.all_present(FEATURES))
    dictionary = D.fit_dictionaries(rows, FEATURES)
    return (
        dictionary.groupBy("feature", "value")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_segments"),
            F.min("idx").alias("min_idx"),
            F.max("idx").alias("max_idx"),
        )
        .filter((F.col("n_segments") >= 2) & (F.col("min_idx") != F.col("max_idx")))
    )


def encoded_feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 14-slot code vector of every usable current sheet (segment all)."""
    rows = nine_rows(spark, base, ["all"]).filter(C.all_present(FEATURES))
    dictionary = D.fit_dictionaries(rows, FEATURES)
    enc = D.encode(rows, dictionary, FEATURES)
    return enc.select(
        "response_id",
        "label",
        "is_train",
        F.array(*[F.col(f"x_{j}") for j in range(len(FEATURES))]).alias("features"),
    )


# ---------------------------------------------------------------- studies


def _study(spark, base, segments=NINE_SEGMENTS, current: DataFrame | None = None, **kw) -> S.StudyResult:
    current = S.current_rows(_responses(spark, base)) if current is None else current
    return S.run_study(in_segments(current, segments), FEATURES, segments=list(segments), **kw)


def _coefficients_of(result: S.StudyResult, model: str) -> DataFrame:
    return result.coefficients.filter(F.col("model") == model).drop("model")


def fit_logistic_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """Coefficients of the logistic regression of every segment."""
    return _coefficients_of(_study(spark, base, models=(LOGISTIC,)), LOGISTIC)


def fit_svm_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """Coefficients of the linear SVM of every segment."""
    return _coefficients_of(_study(spark, base, models=(SVM,)), SVM)


def segment_model_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Quality of both models in each of the nine segments."""
    return S.metrics_table(_study(spark, base))


def top_drivers_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """The five strongest ratings of every segment and model (ranking table written)."""
    ranking = _study(spark, base).ranking.select("segment", "model", "rank", "feature", "coefficient")
    path = write_table(ranking, output_root(spark), "ranking")
    return spark.read.parquet(path)


def drivers_all(spark: SparkSession, base: str) -> DataFrame:
    """Both models on all current sheets: quality and five strongest ratings (rankings written)."""
    result = _study(spark, base, ["all"])
    write_table(result.ranking, output_root(spark), "ranking_all")
    return S.metrics_table(result)


def drivers_by_class(spark: SparkSession, base: str) -> DataFrame:
    """Both models within Business and within all other classes."""
    return S.metrics_table(_study(spark, base, ["business", "economy"]))


def drivers_by_distance_band(spark: SparkSession, base: str) -> DataFrame:
    """Both models within short-haul and long-haul flights."""
    return S.metrics_table(_study(spark, base, ["short", "long"]))


def drivers_by_class_and_band(spark: SparkSession, base: str) -> DataFrame:
    """Both models in each class-by-band cell."""
    cells = ["short_business", "short_economy", "long_business", "long_economy"]
    return S.metrics_table(_study(spark, base, cells))


def drivers_ordinal_encoding(spark: SparkSession, base: str) -> DataFrame:
    """The nine-segment study with ratings entering as their numbers."""
    return S.metrics_table(_study(spark, base, encoding="ordinal"))


def drivers_train_only_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """The nine-segment study with codes learned from training rows only."""
    cols = S.METRIC_COLUMNS[:5] + ["n_unseen"] + S.METRIC_COLUMNS[5:]
    return _study(spark, base, dictionary_from="train").metrics.select(*cols)


def sampled_driver_study(spark: SparkSession, base: str) -> DataFrame:
    """The nine-segment study fitted on a reproducible tenth of the training rows."""
    return S.metrics_table(_study(spark, base, train_filter=C.in_sample("response_id")))


# ---------------------------------------------------------------- refits


def svm_objective_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """The value of its objective that each segment's SVM reached, beside the best value without any rating."""
    result = _study(spark, base, models=(SVM,))
    fits = [f for f in result.fits.values() if f.status == "ok"]
    penalties = spark.createDataFrame(
        [(f.segment, S.SVM_REG / 2 * float(((f.coefficients * f.std) ** 2).sum())) for f in fits],
        "segment string, penalty double",
    )
    models = M.models_frame(spark, fits, len(FEATURES))
    scored = M.score(result.train, models, len(FEATURES), len(fits))
    positive = F.avg("label")
    return (
        scored.join(F.broadcast(penalties), "segment")
        .groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("n_train"),
            (F.avg(F.greatest(F.lit(0.0), 1 - (2 * F.col("label") - 1) * F.col("margin"))) + F.first("penalty")).alias("objective"),
            (2 * F.least(positive, 1 - positive)).alias("constant_objective"),
        )
    )


def improvement_impact(spark: SparkSession, base: str) -> DataFrame:
    """How many more passengers each segment's model expects to satisfy if one service were rated a point higher."""
    result = _study(spark, base, encoding="ordinal", models=(LOGISTIC,))
    fits = [f for f in result.fits.values() if f.status == "ok"]
    weights = spark.createDataFrame(
        [(f.segment, float(f.intercept), [float(c) for c in f.coefficients]) for f in fits],
        "segment string, intercept double, w array<double>",
    )
    x = [F.col(f"x_{j}") for j in range(len(FEATURES))]
    margin = sum((F.col("w")[j] * x[j] for j in range(len(x))), F.col("intercept"))
    rows = result.encoded.join(F.broadcast(weights), "segment").withColumn("margin", margin)

    def probability(m: Column) -> Column:
        return 1 / (1 + F.exp(-m))

    raised = [x[j].between(1, 4) for j in range(len(x))]
    sums = rows.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(probability(F.col("margin"))).alias("mean_probability"),
        F.array(*[
            F.struct(
                F.lit(f).alias("feature"),
                F.count_if(raised[j]).alias("n_raised"),
                F.avg(probability(F.col("margin") + F.when(raised[j], F.col("w")[j]).otherwise(0.0))).alias("raised_probability"),
            )
            for j, f in enumerate(FEATURES)
        ]).alias("per_feature"),
    )
    return sums.select("segment", "n_rows", "mean_probability", F.inline("per_feature")).select(
        "segment", "feature", "n_rows", "n_raised", "mean_probability", "raised_probability",
        (F.col("n_rows") * (F.col("raised_probability") - F.col("mean_probability"))).alias("extra_satisfied"),
    )


def logistic_top_five(spark: SparkSession, base: str) -> list[str]:
    """The whole-table logistic top five, in rank order."""
    result = _study(spark, base, ["all"], models=(LOGISTIC,))
    rows = result.ranking.orderBy("rank").select("feature").collect()
    return [r[0] for r in rows]


REFIT_METRICS_SCHEMA = (
    "segment string, model string, features array<string>, status string, n_train bigint, "
    "n_test bigint, tp bigint, fp bigint, fn bigint, tn bigint, accuracy double, precision double, "
    "recall double, f1 double, auc_hard double, auc double, top_features array<string>"
)


def _places(features: list[str]) -> list[int]:
    return [FEATURES.index(f) for f in features]


def _refit(spark, cur_rows: DataFrame, top: list[str], name: str, sheets: DataFrame | None = None) -> S.StudyResult:
    """The study of all rows as one segment, from the `top` ratings; `sheets` are the rows as stored with this segment."""
    rows = cur_rows.withColumn("segment", F.lit(name))
    return S.run_study(rows, list(top), segments=[name], sheets=sheets, slots={name: _places(top)} if sheets is not None else None)


def _refit_metrics(spark, result: S.StudyResult, features_by_segment: dict) -> DataFrame:
    feats = spark.createDataFrame(
        [(s, list(f)) for s, f in features_by_segment.items()], "segment string, features array<string>"
    )
    m = result.metrics.join(F.broadcast(feats), "segment")
    cols = S.METRIC_COLUMNS[:2] + ["features"] + S.METRIC_COLUMNS[2:-1]
    return m.select(*cols, F.lit(None).cast("array<string>").alias("top_features"))


def drivers_refit_top5(spark: SparkSession, base: str) -> DataFrame:
    """Both models refitted on the whole-table logistic top five, fresh dictionaries."""
    top = logistic_top_five(spark, base)
    cur = S.current_rows(_responses(spark, base)).filter(C.all_present(top))
    result = _refit(spark, cur, top, "all_top5")
    return _refit_metrics(spark, result, {"all_top5": top})


def drivers_refit_top5_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """Each segment's own logistic top five, refitted within the segment."""
    current = S.current_rows(_responses(spark, base))
    sheets = S.keep(in_segments(current))
    first = _study(spark, base, current=current, models=(LOGISTIC,), sheets=sheets)
    ranked = first.ranking.select("segment", "rank", "feature").collect()
    tops: dict[str, list[str]] = {}
    for r in sorted(ranked, key=lambda r: (r["segment"], r["rank"])):
        tops.setdefault(r["segment"], []).append(r["feature"])
    if not tops:
        return spark.createDataFrame([], REFIT_METRICS_SCHEMA)
    rows = nine_rows(spark, base, list(tops), current)
    slots = []
    for k in range(5):
        expr = None
        for seg, feats in tops.items():
            expr = (F.when(F.col("segment") == seg, F.col(feats[k])) if expr is None
                    else expr.when(F.col("segment") == seg, F.col(feats[k])))
        slots.append(expr.alias(f"slot_{k}"))
    slot_rows = rows.select("segment", "response_id", "label", "is_train", *slots).filter(
        C.all_present([f"slot_{k}" for k in range(5)])
    )
    result = S.run_study(
        slot_rows, [f"slot_{k}" for k in range(5)], segments=list(tops), feature_names=tops,
        sheets=sheets, slots={s: _places(top) for s, top in tops.items()},
    )
    return _refit_metrics(spark, result, tops)


def narrow_to_top_features(spark: SparkSession, base: str) -> DataFrame:
    """Current sheets narrowed to id, label, split flag and the raw top-five texts."""
    top = logistic_top_five(spark, base)
    cur = with_typed(current_versions(_responses(spark, base)))
    return cur.select(
        "response_id",
        "label",
        C.is_train("response_id").alias("is_train"),
        F.array(*[F.lit(f) for f in top]).alias("top_features"),
        *[F.col(f).alias(f"feature_{i + 1}") for i, f in enumerate(top)],
    )


# ---------------------------------------------------------------- the whole study


def driver_study_result(spark: SparkSession, base: str):
    """The ten runs: nine segments plus the whole-table top-five refit.

    The refit needs only the logistic ranking of segment 'all', so once the
    logistic models are fitted, the nine SVMs and the refit run side by side.
    Both studies take their rows from the same stored sheets.
    """
    current = S.current_rows(_responses(spark, base))
    sheets = S.keep(in_segments(current).withColumn("segments", F.array_append("segments", F.lit("all_top5"))))
    first = _study(spark, base, current=current, models=(LOGISTIC,), sheets=sheets)
    top = [r[0] for r in first.ranking.filter("segment = 'all' AND model = 'logistic'").orderBy("rank")
           .select("feature").collect()]
    with ThreadPoolExecutor(max_workers=2) as pool:
        nine_job = pool.submit(S.add_models, first, (SVM,))
        refit_job = pool.submit(_refit, spark, current, top, "all_top5", sheets)
        nine, refit = nine_job.result(), refit_job.result()
    metrics = S.metrics_table(nine).unionByName(
        S.metrics_table(refit).withColumn("top_features", F.lit(None).cast("array<string>"))
    )
    coefficients = nine.coefficients.unionByName(refit.coefficients)
    dictionary = nine.dictionary.unionByName(refit.dictionary)
    return nine, refit, metrics, coefficients, dictionary


def run_driver_study(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Run the whole study and write its four result tables under `out` (replacing a rerun)."""
    nine, refit, metrics, coefficients, dictionary = driver_study_result(spark, base)
    write_table(dictionary.withColumn("n", F.col("n").cast("long")), out, "dictionary")
    write_table(coefficients, out, "coefficients")
    write_table(metrics, out, "metrics")
    write_table(nine.ranking.select("segment", "model", "rank", "feature", "coefficient"), out, "ranking")
    return spark.read.parquet(os.path.join(out, "metrics"))


def driver_study(spark: SparkSession, base: str) -> DataFrame:
    """The whole study end to end, written under the output root; returns the 20 metric rows."""
    return run_driver_study(spark, base, os.path.join(output_root(spark), "driver_study"))


def study_coefficients(spark: SparkSession, base: str) -> DataFrame:
    """All coefficients of the twenty study models (coefficient table written)."""
    _, _, _, coefficients, _ = driver_study_result(spark, base)
    path = write_table(coefficients, output_root(spark), "coefficients")
    return spark.read.parquet(path)


def reported_metrics_swapped(spark: SparkSession, base: str) -> DataFrame:
    """The 19 evaluations in the printed layout: precision/recall swapped, matrix transposed."""
    _, _, metrics, _, _ = driver_study_result(spark, base)
    printed = metrics.filter(~((F.col("segment") == "long_business") & (F.col("model") == LOGISTIC)))
    return printed.select("segment", "model", *M.swapped_report_columns())


# ---------------------------------------------------------------- scores and curves


def scored_test_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Whole-table test sheets with label, logistic margin and prediction."""
    result = _study(spark, base, ["all"], models=(LOGISTIC,))
    return result.scored.select(
        "response_id", F.col("label").cast("double").alias("label"), "margin", "prediction"
    )


def confusion_matrix_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """Long-form confusion counts of every fitted model: four rows per segment and model."""
    result = _study(spark, base)
    ok = [(s, m) for (s, m), f in result.fits.items() if f.status == "ok"]
    cells = spark.createDataFrame(
        [(s, m, float(y), float(p)) for s, m in ok for y in (0, 1) for p in (0, 1)],
        "segment string, model string, label double, prediction double",
    )
    counts = result.scored.groupBy(
        "segment", "model", F.col("label").cast("double").alias("label"), "prediction"
    ).agg(F.count(F.lit(1)).alias("n"))
    return cells.join(counts, ["segment", "model", "label", "prediction"], "left").select(
        "segment", "model", "label", "prediction", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def model_disagreement(spark: SparkSession, base: str) -> DataFrame:
    """How often the two models of a segment disagree on its test sheets."""
    result = _study(spark, base)
    both = [s for s in NINE_SEGMENTS
            if all(result.fits[(s, m)].status == "ok" for m in (LOGISTIC, SVM))]
    per_row = (
        result.scored.filter(F.col("segment").isin(both))
        .groupBy("segment", "response_id", "label")
        .agg(
            F.max(F.when(F.col("model") == LOGISTIC, F.col("prediction"))).alias("p_lr"),
            F.max(F.when(F.col("model") == SVM, F.col("prediction"))).alias("p_svm"),
        )
    )
    y = F.col("label").cast("double")
    return per_row.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("p_lr") != F.col("p_svm")).alias("n_disagree"),
        F.count_if((F.col("p_lr") == y) & (F.col("p_svm") == y)).alias("n_both_right"),
    ).withColumn("disagree_share", F.col("n_disagree") / F.col("n_test"))


def score_all_responses(spark: SparkSession, base: str) -> DataFrame:
    """Probability and prediction of the whole-table logistic model for every usable sheet (written)."""
    result = _study(spark, base, ["all"], models=(LOGISTIC,))
    fit = result.fits[("all", LOGISTIC)]
    scores = scores_with(result.encoded, fit, len(FEATURES))
    path = write_table(scores, output_root(spark), "scores")
    return spark.read.parquet(path)


def scores_with(encoded: DataFrame, fit, p: int) -> DataFrame:
    """margin, probability and 0/1 prediction of one fitted model on encoded rows."""
    margin = F.lit(float(fit.intercept)) + sum(
        (F.lit(float(c)) * F.col(f"x_{j}") for j, c in enumerate(fit.coefficients)), F.lit(0.0)
    )
    return encoded.select(
        "response_id",
        margin.alias("margin"),
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("probability"),
        F.when(margin > 0, 1).otherwise(0).cast("int").alias("prediction"),
    )


def roc_curve_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """ROC points of every fitted model: one per distinct margin, plus the origin."""
    return M.roc_points(_study(spark, base).scored)


def approx_auc_binned(spark: SparkSession, base: str) -> DataFrame:
    """Binned ROC area of each segment's logistic model (bounded memory at any scale)."""
    result = _study(spark, base, models=(LOGISTIC,))
    return M.binned_auc(result.scored, keys=("segment",))


def driver_consistency(spark: SparkSession, base: str) -> DataFrame:
    """How often each rating is a top-five driver across segments and models."""
    ranking = _study(spark, base).ranking
    per = ranking.groupBy("feature").agg(
        F.count_if(F.col("model") == LOGISTIC).cast("int").alias("n_logistic"),
        F.count_if(F.col("model") == SVM).cast("int").alias("n_svm"),
        F.avg("rank").alias("mean_rank"),
        F.count_if(F.col("coefficient") < 0).cast("int").alias("n_negative"),
    )
    names = spark.createDataFrame([(f,) for f in FEATURES], "feature string")
    return names.join(per, "feature", "left").select(
        "feature",
        F.coalesce("n_logistic", F.lit(0)).alias("n_logistic"),
        F.coalesce("n_svm", F.lit(0)).alias("n_svm"),
        "mean_rank",
        F.coalesce("n_negative", F.lit(0)).alias("n_negative"),
    )


def top_drivers_standardized(spark: SparkSession, base: str) -> DataFrame:
    """Drivers ranked by coefficient times the feature's spread in the segment."""
    result = _study(spark, base)
    stds = spark.createDataFrame(
        [(f.segment, f.model, j, float(s)) for f in result.fits.values() if f.status == "ok"
         for j, s in enumerate(f.std)],
        "segment string, model string, slot int, s double",
    )
    coefs = result.coefficients.join(stds, ["segment", "model", "slot"]).withColumn(
        "std_coefficient", F.col("coefficient") * F.col("s")
    )
    return top_features(coefs, 5, by="std_coefficient").select(
        "segment", "model", "rank", "feature", "coefficient", "std_coefficient"
    )


# ---------------------------------------------------------------- other segmentations


def _typed_current(spark, base, extra=()) -> DataFrame:
    return S.current_rows(_responses(spark, base), extra=tuple(extra))


def _keyed_study(rows: DataFrame) -> DataFrame:
    rows = store(rows.select("segment", "response_id", "label", "is_train", *FEATURES))
    return S.metrics_table(S.run_study(rows, FEATURES))


def _flights(spark, base, cols) -> DataFrame:
    return read_table(spark, base, "flights").select("flight_id", *cols)


def delay_band(arrival_delay: Column, cancelled: Column, matched: Column) -> Column:
    """Arrival-delay band of a flown flight; 'unknown' without flight or delay."""
    return (
        F.when(~matched, F.lit("unknown"))
        .when(cancelled, F.lit("cancelled"))
        .when(arrival_delay.isNull(), F.lit("unknown"))
        .when(arrival_delay <= 15, F.lit("on_time"))
        .when(arrival_delay <= 60, F.lit("late_16_60"))
        .when(arrival_delay <= 180, F.lit("late_61_180"))
        .otherwise(F.lit("late_over_180"))
    )


def drivers_by_origin(spark: SparkSession, base: str) -> DataFrame:
    """The study per departure airport of the flown flight."""
    cur = _typed_current(spark, base, ["flight_id"])
    rows = join_dimension(cur, _flights(spark, base, ["origin"]), "flight_id", "inner", salt_key="flight_id")
    return _keyed_study(tag_by(rows, F.col("origin")))


def drivers_by_month(spark: SparkSession, base: str) -> DataFrame:
    """The study per UTC submission month."""
    cur = _typed_current(spark, base, ["submitted_at"])
    return _keyed_study(tag_by(cur, C.month_text("submitted_at")))


def segment_model_metrics_by_month_and_class(spark: SparkSession, base: str) -> DataFrame:
    """The study per UTC submission month within each class group."""
    cur = _typed_current(spark, base, ["submitted_at"])
    pair = F.concat_ws(" ", C.month_text("submitted_at"), F.lower("class_group"))
    found = _keyed_study(tag_by(cur.filter("class_group IS NOT NULL AND submitted_at IS NOT NULL"), pair))
    parts = F.split("segment", " ")
    return found.select(parts[0].alias("month"), parts[1].alias("class_group"), *found.columns[1:])


def drivers_by_travel_purpose(spark: SparkSession, base: str) -> DataFrame:
    """The study per travel purpose as stored."""
    cur = _typed_current(spark, base, ["travel_purpose"])
    return _keyed_study(tag_by(cur, F.col("travel_purpose")))


def drivers_by_delay_band(spark: SparkSession, base: str) -> DataFrame:
    """The study per arrival-delay band of the flown flight."""
    cur = _typed_current(spark, base, ["flight_id"])
    fl = _flights(spark, base, ["arrival_delay_min", "cancelled"]).withColumn("_matched", F.lit(True))
    rows = join_dimension(cur, fl, "flight_id", "left", salt_key="flight_id")
    band = delay_band(F.col("arrival_delay_min"), F.col("cancelled"), F.coalesce("_matched", F.lit(False)))
    return _keyed_study(tag_by(rows, band))


def _with_profile(spark, base, cols):
    cur = _typed_current(spark, base, ["passenger_id", "submitted_at"])
    return with_profile_at_submission(cur, read_table(spark, base, "passengers"), cols)


def drivers_by_loyalty_tier(spark: SparkSession, base: str) -> DataFrame:
    """The study per loyalty tier held at submission ('none' without tier, 'unknown' without profile)."""
    rows = _with_profile(spark, base, ["loyalty_tier"])
    tier = F.when(~F.col("has_profile"), F.lit("unknown")).otherwise(F.coalesce("loyalty_tier", F.lit("none")))
    return _keyed_study(tag_by(rows, tier))


def drivers_by_customer_type(spark: SparkSession, base: str) -> DataFrame:
    """The study per customer type of the profile valid at submission."""
    rows = _with_profile(spark, base, ["customer_type"])
    kind = F.when(~F.col("has_profile"), F.lit("unknown")).otherwise(F.coalesce("customer_type", F.lit("unknown")))
    return _keyed_study(tag_by(rows, kind))


def save_whole_table_model(spark: SparkSession, base: str, model_dir: str) -> str:
    """Fit the whole-table logistic model and save its coefficients and dictionary under `model_dir`."""
    result = _study(spark, base, ["all"], models=(LOGISTIC,))
    write_table(result.coefficients.filter(F.col("model") == LOGISTIC), model_dir, "coefficients")
    write_table(result.dictionary, model_dir, "dictionary")
    return model_dir
