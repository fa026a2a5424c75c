"""The segmented driver study: dictionaries, split, fits, evaluation and ranking.

Input is a frame of *tagged rows*: one row per (segment, response) with
`segment`, or one per response with an array of all its `segments`; and with
`response_id`, `label` (0/1), `is_train` and the raw feature columns.
`run_study` then

1. keeps usable rows (no null feature, or every rating readable for ordinal
   encoding);
2. learns each segment's frequency dictionaries in one grouped count and
   encodes every row by a lookup that is sent to all tasks (size checked);
3. stores the codes of training rows as matrices;
4. fits the logistic regression and the linear SVM of every segment
   (`operators.fits`), several at a time;
5. scores the test rows of all segments in one pass, and derives the confusion
   counts, rates and the exact ROC area per (segment, model) from their margins;
6. ranks features by |coefficient| per (segment, model).

Only per-segment sums and coefficients reach the driver. The input is read once:
its usable rows are kept as batches of numbered texts, from which all passes start.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segdrivers.functions import columns as C
from segdrivers.operators import dictionary as D
from segdrivers.operators import joint_fits
from segdrivers.operators import metrics as M
from segdrivers.operators.fits import LOGISTIC, SVM, Fit, fit_blocks
from segdrivers.operators.ranking import top_feature_arrays, top_features
from segdrivers.schema import NINE_SEGMENTS, RATING_COLUMNS
from segdrivers.session import store
from segdrivers.sources.current import current_versions, with_typed

LR_REG = 1e-5
SVM_REG = 1e-4
TOP_K = 5
MODELS = (LOGISTIC, SVM)

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("segment", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("n_train", T.LongType()),
    ]
)


@dataclass
class StudyResult:
    dictionary: DataFrame | None
    coefficients: DataFrame
    ranking: DataFrame
    fits: dict
    blocks: DataFrame
    encode: Callable[..., DataFrame]
    features: list
    segments: list
    has_unseen: bool = False
    _train: DataFrame | None = None
    _test: DataFrame | None = None
    _scored: DataFrame | None = None
    _metrics: DataFrame | None = None

    @property
    def encoded(self) -> DataFrame:
        """All usable rows with their codes, which are written when they are first asked for."""
        if self._train is None:
            self._train = self.encode("is_train")
        return self._train.unionByName(self._all_test)

    @property
    def train(self) -> DataFrame:
        """Training rows with their codes, for a single pass over them: they are coded as they are read."""
        return self.encode("is_train", keep=False) if self._train is None else self._train

    @property
    def _all_test(self) -> DataFrame:
        if self._test is None:
            self._test = self.encode("is_test")
        return self._test

    @property
    def test(self) -> DataFrame:
        """Test rows with their codes, without those that have an unseen text."""
        return self._all_test.filter(C.all_present([f"x_{j}" for j in range(len(self.features))])) if self.has_unseen else self._all_test

    @property
    def scored(self) -> DataFrame:
        """Test rows scored by every fitted model of their segment."""
        if self._scored is None:
            fits = list(self.fits.values())
            n_ok = sum(1 for f in fits if f.status == "ok")
            models = M.models_frame(self.blocks.sparkSession, fits, len(self.features))
            self._scored = M.score(self.test, models, len(self.features), n_ok)
        return self._scored

    @property
    def metrics(self) -> DataFrame:
        """One row per (segment, model): status, sizes, confusion counts and measures."""
        if self._metrics is None:
            self._metrics = _metrics(self)
        return self._metrics


def current_rows(responses: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed current versions with split flag, narrowed to what a study needs."""
    cur = with_typed(current_versions(responses)).withColumn("is_train", C.is_train("response_id"))
    return cur.select(
        "response_id", "label", "is_train", "class_group", "band", *RATING_COLUMNS, *extra
    )


def _coefficient_frame(spark: SparkSession, fits: list[Fit], feature_names) -> DataFrame:
    """(segment, model, slot, feature, coefficient, intercept) of fitted models.

    `feature_names` is a list (same for all segments) or a dict segment -> list.
    """
    data = []
    for f in fits:
        if f.status != "ok":
            continue
        names = feature_names[f.segment] if isinstance(feature_names, dict) else feature_names
        for j, c in enumerate(f.coefficients):
            data.append((f.segment, f.model, j, names[j], float(c), float(f.intercept)))
    schema = "segment string, model string, slot int, feature string, coefficient double, intercept double"
    return spark.createDataFrame(data, schema)


def _status_frame(spark: SparkSession, fits: list[Fit]) -> DataFrame:
    return spark.createDataFrame(
        [(f.segment, f.model, f.status, f.n_train) for f in fits], METRICS_SCHEMA
    )


KEPT = ["response_id", "label", "is_train", "is_test", "is_fitted", "part"]


def _flagged(rows: DataFrame, features: list[str], is_fitted: Column, part: Column | None = None) -> DataFrame:
    return rows.select("segments", "response_id", "label", "is_train", (~F.col("is_train")).alias("is_test"), is_fitted.alias("is_fitted"),
                       joint_fits.part_of(part), *features)


def keep(rows: DataFrame, features: list[str] = list(RATING_COLUMNS)) -> DataFrame:
    """Rows with all their `segments`, stored once for several studies that each take some of the segments and features."""
    return D.keep_sheets(_flagged(rows, features, F.col("is_train")), features, KEPT)


def run_study(
    rows: DataFrame,
    features: list[str] = list(RATING_COLUMNS),
    segments: list[str] | None = None,
    encoding: str = "frequency",
    dictionary_from: str = "all",
    train_filter: Column | None = None,
    models=MODELS,
    lr_reg: float = LR_REG,
    svm_reg: float = SVM_REG,
    k: int = TOP_K,
    feature_names=None,
    part: Column | None = None,
    sheets: DataFrame | None = None,
    slots: dict[str, list[int]] | None = None,
) -> StudyResult:
    """Fit, evaluate and rank both models within every segment of `rows`.

    encoding: 'frequency' (a text's frequency rank in its segment, numbered
    as MLlib's StringIndexer does) or 'ordinal' (the rating's number).
    dictionary_from: 'all' usable rows of a segment, or 'train' rows only; with
    'train', test rows holding an unseen text are counted in n_unseen and not
    scored. train_filter: an extra condition on training rows (sampling).
    segments: names that must appear in the output even without rows; by
    default the distinct segments of `rows`.
    feature_names: names reported per slot (list, or dict segment -> list)
    when `features` are generic slot columns.
    part: a number of each row by which the stored training rows are parted.
    sheets: `rows` as stored by `keep`, possibly with more segments and
    features; `slots` has the places of each segment's features among those
    stored, by default the first ones. All of `segments` must be named.
    """
    spark = rows.sparkSession
    p = len(features)
    if "segments" not in rows.columns:
        rows = rows.withColumn("segments", F.array("segment"))
    if segments is None:
        segments = [r[0] for r in rows.select(F.explode("segments")).distinct().collect()]
    names = feature_names if feature_names is not None else list(features)

    has_unseen = dictionary_from == "train" and encoding != "ordinal"
    is_fitted = F.col("is_train") if train_filter is None else F.col("is_train") & train_filter
    usable = _flagged(rows.filter(C.all_present(features)), features, is_fitted, part)
    if sheets is None:
        sheets = D.keep_sheets(usable, features, KEPT)
    else:
        slots = slots or dict.fromkeys(segments, list(range(p)))
    codes = dictionary = store(D.sheet_dictionaries(sheets, features, "is_train" if has_unseen else None, slots))
    if encoding == "ordinal":
        codes, dictionary, n_entries = dictionary.withColumn("idx", C.rating_value("value")), None, dictionary.count()
    else:
        n_entries = D.check_dictionary(dictionary)

    if n_entries > D.SENT_ENTRIES:
        sheets, slots = store(usable), None

    def encode(where: str, then=None, form=None, keep: bool = True) -> DataFrame:
        """Encoded rows of those `where` this column is true, or what `then` makes of their labels and codes; stored with `keep`."""
        columns = ["label"] if then else ["response_id", "label", "is_train"]
        found = D.encode_sheets(sheets, codes, features, n_entries, columns, then, form or D.encoded_form(usable.schema, columns, p), where, slots)
        found = found.filter(C.all_present([f"x_{j}" for j in range(p)])) if encoding == "ordinal" and not then else found
        return store(found) if keep else found

    blocks = store(D.encode_sheets(sheets, codes, features, n_entries, ["part", "label"], joint_fits.pack, joint_fits.BLOCK, "is_fitted", slots))
    fits = fit_blocks(blocks, {m: lr_reg if m == LOGISTIC else svm_reg for m in models}, segments)
    coefficients = _coefficient_frame(spark, list(fits.values()), names)
    ranking = top_features(coefficients, k)
    return StudyResult(
        dictionary, coefficients, ranking, fits, blocks, encode,
        list(names) if not isinstance(names, dict) else list(features), list(segments), has_unseen,
    )


def add_models(result: StudyResult, models, lr_reg: float = LR_REG, svm_reg: float = SVM_REG, k: int = TOP_K) -> StudyResult:
    """The same study with more model kinds fitted on its (already encoded) training rows."""
    spark = result.blocks.sparkSession
    fits = result.fits | fit_blocks(result.blocks, {m: lr_reg if m == LOGISTIC else svm_reg for m in models}, result.segments)
    names = sorted({r["slot"]: r["feature"] for r in result.coefficients.select("slot", "feature").collect()}.items())
    names = [n for _, n in names] or list(result.features)
    coefficients = _coefficient_frame(spark, list(fits.values()), names)
    return replace(result, coefficients=coefficients, ranking=top_features(coefficients, k), fits=fits, _scored=None, _metrics=None)


def _metrics(result: StudyResult) -> DataFrame:
    spark = result.blocks.sparkSession
    fits = list(result.fits.values())
    found = result.encode("is_test", M.count_margins(fits), M.MARGINS)
    margins = found.filter("model IS NOT NULL")
    counts = M.confusion_counts(margins)
    auc = M.exact_auc(margins)
    n_test = found.filter("model IS NULL").groupBy("segment").agg(F.sum(F.col("pos") + F.col("neg")).alias("n_test"), F.sum("unseen").alias("n_unseen"))
    status = _status_frame(spark, fits)
    tops = top_feature_arrays(result.ranking)
    ok = F.col("status") == "ok"
    base = (
        status.join(n_test, "segment", "left")
        .join(counts, ["segment", "model"], "left")
        .join(auc, ["segment", "model"], "left")
        .join(tops, ["segment", "model"], "left")
    )
    cols = [
        "segment",
        "model",
        "status",
        F.col("n_train").cast("long").alias("n_train"),
        F.coalesce(F.col("n_test"), F.lit(0)).cast("long").alias("n_test"),
    ]
    if result.has_unseen:
        cols.append(F.coalesce(F.col("n_unseen"), F.lit(0)).cast("long").alias("n_unseen"))
    cols += [F.when(ok, F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c) for c in ("tp", "fp", "fn", "tn")]
    counted = base.select(*cols, F.when(ok, F.col("auc")).alias("auc"), "top_features")
    # Counts are null unless the model exists, so every measure is null then too.
    return counted.select(
        *[c for c in counted.columns if c not in ("auc", "top_features")],
        *M.measure_columns(),
        "auc",
        "top_features",
    )


METRIC_COLUMNS = [
    "segment", "model", "status", "n_train", "n_test", "tp", "fp", "fn", "tn",
    "accuracy", "precision", "recall", "f1", "auc_hard", "auc", "top_features",
]


def metrics_table(result: StudyResult) -> DataFrame:
    """The metrics in the published column order."""
    return result.metrics.select(*METRIC_COLUMNS)
