"""Named queries of the modelling stages and the end-to-end propensity job.

Fitting is the expensive part, so a fitted pipeline is kept for the life of the
session and shared by the queries that report on it (validation scores, rounds,
importances, test scores).  It is fitted again when the panel's files change.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobranza.functions.columns import period_int, period_str
from cobranza.operators import encode as E
from cobranza.operators import metrics as M
from cobranza.operators import scale as S
from cobranza.operators.ranking import exact_auc, global_row_number
from cobranza.plans import features as FE
from cobranza.plans import models as MD
from cobranza.plans.panel_queries import curated_panel, feature_table
from cobranza.sources.panel import PANEL_TABLE, read_raw_new_month, table_path
from cobranza.session import run_folder
from cobranza.sources.sinks import write_ranked_csv, write_table, written

KEY = ["identificacion", "mes"]
LABEL = "pago"

# Settings of the end-to-end job.
END_TO_END = MD.Settings()

_FITS: dict[tuple, MD.PipelineResult] = {}


def _version(spark: SparkSession, folder: str) -> tuple:
    """What changes when the panel's files do: their number and a digest of paths, sizes and times."""
    files = spark.read.parquet(table_path(folder, PANEL_TABLE)).select(
        F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("h")
    )
    return tuple(files.distinct().agg(F.count("h"), F.sum(F.col("h").cast("decimal(38,0)"))).first())


def _key(spark: SparkSession, folder: str, settings: MD.Settings) -> tuple:
    return (spark.sparkContext.applicationId, folder, _version(spark, folder), repr(settings))


def fitted(spark: SparkSession, folder: str, settings: MD.Settings = END_TO_END, fresh: bool = False) -> MD.PipelineResult:
    """The fitted pipeline for this session, panel and settings; ``fresh`` fits it again in any case."""
    key = _key(spark, folder, settings)
    if fresh or key not in _FITS:
        _FITS[key] = MD.fit_pipeline(feature_table(spark, folder), settings)
    return _FITS[key]


def _with_split(spark: SparkSession, folder: str, s: MD.Settings = END_TO_END) -> DataFrame:
    return feature_table(spark, folder).withColumn("split", MD.split_column(F.col("mes_int"), s))


# --- encoding ------------------------------------------------------------------


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Dummy columns per row, with levels learned on the training split."""
    df = _with_split(spark, folder)
    encoder = E.fit_one_hot(df.where(F.col("split") == "train"))
    return encoder.transform(df).select(*KEY, "split", *encoder.columns)


def target_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Region, creditor and document type as smoothed train payment rates."""
    cur = curated_panel(spark, folder)
    from cobranza.functions.columns import fill_unknown

    df = cur.select(
        *KEY, LABEL, *[fill_unknown(c).alias(c) for c in E.TARGET_ENCODED],
        MD.split_column(period_int("mes"), END_TO_END).alias("split"),
    )
    encoder = E.fit_target_encoder(df.where(F.col("split") == "train"))
    return encoder.transform(df).select(*KEY, *E.TARGET_ENCODED)


def align_columns(spark: SparkSession, folder: str) -> DataFrame:
    """For each split, train's ordered feature columns and whether the split lacked each.

    A split lacks a dummy column when, encoding that split on its own (sorted
    observed levels, first dropped), the level would not get a column.
    Binned columns have declared levels, so every split has all of them.
    """
    table = _with_split(spark, folder)
    df = written(table.select(LABEL, "split", *E.ONE_HOT_TEXT, *E.TARGET_ENCODED), os.path.join(run_folder(spark, "columns"), "encoded"))
    fit = MD.fit_encoders(table, df)
    names = fit.feature_names
    text_dummies = {
        E.dummy_name(c, lv): (c, lv) for c in E.ONE_HOT_TEXT for lv in fit.one_hot.levels.get(c, [])
    }
    levels = (
        df.select(
            "split",
            F.inline(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in E.ONE_HOT_TEXT])),
        )
        .where(F.col("v").isNotNull())
        .distinct()
    )
    # The first sorted level of each split is dropped by its own encoding.
    first = levels.groupBy("split", "c").agg(F.min("v").alias("_first"))
    kept = levels.join(first, ["split", "c"]).where(F.col("v") != F.col("_first")).select("split", "c", "v")
    present = sorted(r["split"] for r in df.select("split").distinct().collect())
    grid = df.sparkSession.createDataFrame(
        [(sp, i + 1, n, *(text_dummies.get(n, (None, None)))) for sp in present for i, n in enumerate(names)],
        "split string, position int, column_name string, c string, v string",
    )
    has = kept.withColumn("_has", F.lit(1))
    out = grid.join(has, ["split", "c", "v"], "left")
    filled = F.when(
        (F.col("split") != "train") & F.col("c").isNotNull() & F.col("_has").isNull(), F.lit(1)
    ).otherwise(F.lit(0))
    return out.select("split", "position", "column_name", filled.alias("filled"))


# --- resampling, scaling, weights ------------------------------------------------


def _train_rows(spark: SparkSession, folder: str) -> DataFrame:
    prepared = MD.prepare(feature_table(spark, folder), END_TO_END)
    return prepared.split("train").select(LABEL, "features", "identificacion", "mes_int")


def _counts_table(spark: SparkSession, before: tuple[int, int], after: tuple[int, int]) -> DataFrame:
    rows = [("before", 0, before[0]), ("before", 1, before[1]), ("after", 0, after[0]), ("after", 1, after[1])]
    return spark.createDataFrame(rows, "stage string, pago int, rows bigint")


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Train rows per class before oversampling, and the counts oversampling yields.

    The minority count after is floor(ratio x majority) when that is larger.
    """
    cur = curated_panel(spark, folder)
    train = cur.where(period_int("mes") <= F.lit(END_TO_END.train_end))
    counts = train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows"))
    target = F.floor(F.lit(END_TO_END.smote_ratio) * F.max("rows").over(_whole()))
    is_minor = F.col("rows") == F.min("rows").over(_whole())
    after = counts.select(
        F.lit("after").alias("stage"), LABEL,
        F.when(is_minor & (target > F.col("rows")), target).otherwise(F.col("rows")).cast("bigint").alias("rows"),
    )
    before = counts.select(F.lit("before").alias("stage"), LABEL, F.col("rows").cast("bigint"))
    return before.unionByName(after)


def _whole():
    from pyspark.sql import Window

    # At most one row per class: the window is bounded by the label's values.
    return Window.partitionBy(F.lit(0))


def smote_oversample(spark: SparkSession, folder: str) -> DataFrame:
    """Original train rows plus synthetic payers: synthetic, pago, features."""
    over = MD.oversample(_train_rows(spark, folder), END_TO_END)
    return over.rows.select("synthetic", LABEL, "features")


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population deviation (1 if zero) of each training feature."""
    prepared = MD.prepare(feature_table(spark, folder), END_TO_END)
    means, scales = S.fit_standard_scaler(prepared.split("train"), "features")
    rows = list(zip(prepared.feature_names, means, scales))
    return spark.createDataFrame(rows, "feature string, mean double, scale double")


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Per-model, per-class row weights from the oversampled class counts."""
    counts = {(r["stage"], r["pago"]): r["rows"] for r in class_counts(spark, folder).collect()}
    w = S.class_weights(counts.get(("after", 0), 0), counts.get(("after", 1), 0))
    rows = [(m, c, float(w[m][c])) for m in ["logistic", "boosted"] for c in [0, 1]]
    return spark.createDataFrame(rows, "model string, pago int, weight double")


# --- models --------------------------------------------------------------------


def train_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the weighted L2 logistic regression, intercept last."""
    fit = fitted(spark, folder)
    coef = [float(x) for x in fit.logistic.model.coefficients.toArray()]
    rows = list(zip(fit.prepared.feature_names, coef)) + [("intercept", float(fit.logistic.model.intercept))]
    return spark.createDataFrame(rows, "term string, coefficient double")


def train_boosted(spark: SparkSession, folder: str) -> DataFrame:
    """Validation rows scored by the boosted model (best round)."""
    fit = fitted(spark, folder)
    val = fit.prepared.split("validation").select(*KEY, LABEL, "features")
    return fit.boosted.score(val).select(*KEY, LABEL, "probabilidad_pago")


def early_stopping(spark: SparkSession, folder: str) -> DataFrame:
    """Validation AUC per evaluated boosting round, with the chosen round marked."""
    fit = fitted(spark, folder)
    rows = [(r, a, 1 if r == fit.boosted.best_round else 0) for r, a in fit.boosted.curve]
    return spark.createDataFrame(rows, "round int, validation_auc double, best int")


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of each feature in the trees used for scoring, ranked."""
    fit = fitted(spark, folder)
    ranked = sorted(MD.importances(fit.boosted, fit.prepared.feature_names), key=lambda t: (-t[1], t[0]))
    rows = [(n, v, i + 1) for i, (n, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Both models' validation AUC and which one scores the test months."""
    fit = fitted(spark, folder)
    rows = [("logistic", fit.logistic_val_auc, 0), ("boosted", fit.boosted_val_auc, 1)]
    return spark.createDataFrame(rows, "model string, validation_auc double, used int")


def test_scores(fit: MD.PipelineResult) -> DataFrame:
    """Boosted scores of the test months with the top-decile decision."""
    test = fit.prepared.split("test").select(*KEY, LABEL, "features")
    scored = fit.boosted.score(test).select(*KEY, LABEL, "probabilidad_pago")
    decided = M.at_cutoff(scored.withColumn("_g", F.lit(0)), ["_g"], "probabilidad_pago",
                          fit.settings.top_quantile)
    return decided.select(*KEY, LABEL, "probabilidad_pago", F.col("predicted").alias("prediccion"))


def propensity_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Curate, featurise, split, encode, oversample, train both models, score test months."""
    return test_scores(fitted(spark, folder))


def decision_report(validation: DataFrame, test: DataFrame, out: str, top_quantile: float) -> DataFrame:
    """How two cut-offs decide on the test rows: the one tuned on validation rows, and the top decile of the scores.

    Both tables have ``pago`` and ``probabilidad_pago``.  Writes ``report``
    (per class), ``top_segment`` (its rows) and ``decisions``, which is returned.
    """
    score = "probabilidad_pago"
    one = lambda df: df.withColumn("_g", F.lit(0))
    tuned = M.best_threshold(one(validation), ["_g"], score, LABEL).select(F.lit("tuned").alias("regla"), F.col("threshold").alias("umbral"))
    top = M.cutoffs(one(test), ["_g"], score, top_quantile).select(F.lit("top_decile").alias("regla"), F.col("cutoff").alias("umbral"))
    # One row per rule.
    rules = tuned.unionByName(top).checkpoint()
    rows = test.join(F.broadcast(rules)).withColumn("predicted", (F.col(score) >= F.col("umbral")).cast("int"))
    written(rows.where("regla = 'top_decile' and predicted = 1").drop("regla", "predicted"), os.path.join(out, "top_segment"))
    counts = M.confusion_counts(rows, ["regla", "umbral"], LABEL, F.col("predicted")).checkpoint()
    written(M.classification_report(counts, ["regla"]), os.path.join(out, "report"))
    base = F.try_divide((F.col("tp") + F.col("fn")).cast("double"), F.col("n"))
    found = M.with_binary_metrics(counts).withColumn("base_rate", base)
    lift = F.try_divide(F.col("precision"), F.col("base_rate"))
    columns = ["tp", "fp", "fn", "tn", "precision", "recall", "f1", "accuracy", "base_rate", lift.alias("lift")]
    return written(found.select("regla", "umbral", F.col("n").alias("rows"), *columns), os.path.join(out, "decisions"))


def heldout_decision_report(spark: SparkSession, folder: str) -> DataFrame:
    """What the end-to-end model's decisions are worth in the test months, at a tuned cut-off and at the top decile."""
    fit = fitted(spark, folder)
    scored = {s: fit.boosted.score(fit.prepared.split(s)).select(*KEY, LABEL, "probabilidad_pago") for s in ("validation", "test")}
    return decision_report(scored["validation"], scored["test"], run_folder(spark, "decisions"), fit.settings.top_quantile)


def monthly_test_stability(spark: SparkSession, folder: str) -> DataFrame:
    """AUC and rows per test month of the end-to-end scores."""
    scores = propensity_end_to_end(spark, folder)
    auc = exact_auc(scores, ["mes"], "probabilidad_pago", LABEL).where(F.col("auc").isNotNull())
    return auc.select(
        period_str("mes").alias("mes_str"), (F.col("positives") + F.col("negatives")).alias("rows"), "auc"
    )


def all_labeled(panel: DataFrame) -> MD.Settings:
    """Settings that train on every month of the panel, the last one included."""
    last = panel.agg(F.max(period_int("mes"))).first()[0]
    return replace(END_TO_END, train_end=last, val_end=last)


def score_new_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the unlabeled month's debtors by boosted propensity to pay.

    The model is trained on all labeled months, with the number of rounds that
    the end-to-end job has chosen.
    """
    rounds = fitted(spark, folder).boosted.best_round
    panel = curated_panel(spark, folder)
    fit = MD.fit_final(feature_table(spark, folder), all_labeled(panel), rounds)
    new = FE.curate_new_month(read_raw_new_month(spark, folder))
    feats = FE.new_month_full_features(panel, new).drop(LABEL)
    matrix = fit.encoders.transform(feats)
    scored = fit.boosted.score(matrix).select(*KEY, "probabilidad_pago")
    return global_row_number(
        scored, [F.col("probabilidad_pago").desc(), F.col("identificacion").asc()], "rank"
    ).select(*KEY, "probabilidad_pago", "rank")


# --- the job with its written outputs ---------------------------------------------


def run_propensity_job(spark: SparkSession, folder: str, out: str) -> MD.PipelineResult:
    """Run the whole job and write its outputs under ``out``.

    Writes: ``scores/`` (CSV with header, highest score first), ``metrics``,
    ``monthly_auc``, ``feature_importance``, ``model_comparison`` and
    ``class_counts`` (parquet).  Every write replaces its target.
    """
    fit = fitted(spark, folder, fresh=True)
    scores = test_scores(fit).checkpoint(eager=True)
    write_ranked_csv(scores, os.path.join(out, "scores"),
                     [F.col("probabilidad_pago").desc(), F.col("identificacion").asc(), F.col("mes").asc()])
    whole = scores.withColumn("_g", F.lit(0))
    counts = M.confusion_counts(whole, ["_g"], LABEL, F.col("prediccion"))
    auc = exact_auc(whole, ["_g"], "probabilidad_pago", LABEL).select("_g", "auc")
    metrics = M.with_binary_metrics(counts).join(auc, "_g")
    write_table(metrics.select("auc", "precision", "recall", "f1", "accuracy"), os.path.join(out, "metrics"))
    monthly = exact_auc(scores, ["mes"], "probabilidad_pago", LABEL).where(F.col("auc").isNotNull()).select(
        period_str("mes").alias("mes_str"), (F.col("positives") + F.col("negatives")).alias("rows"), "auc"
    )
    write_table(monthly, os.path.join(out, "monthly_auc"))
    ranked = sorted(MD.importances(fit.boosted, fit.prepared.feature_names), key=lambda t: (-t[1], t[0]))
    write_table(spark.createDataFrame([(n, v, i + 1) for i, (n, v) in enumerate(ranked)],
                                      "feature string, importance double, rank int"),
                os.path.join(out, "feature_importance"))
    write_table(spark.createDataFrame(
        [("logistic", fit.logistic_val_auc, 0), ("boosted", fit.boosted_val_auc, 1)],
        "model string, validation_auc double, used int"), os.path.join(out, "model_comparison"))
    (b0, b1), (a0, a1) = fit.oversampled.before, fit.oversampled.after
    write_table(_counts_table(spark, (b0, b1), (a0, a1)), os.path.join(out, "class_counts"))
    return fit


def model_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Both models on the validation month: AUC and top-decile decision quality.

    Each model's validation scores are cut at their own interpolated 90th
    percentile; precision, recall, F1 and accuracy follow as in the test report.
    """
    fit = fitted(spark, folder)
    val = fit.prepared.split("validation").select(*KEY, LABEL, "features")
    both = fit.logistic.score(val).select(F.lit("logistic").alias("model"), LABEL, "probabilidad_pago").unionByName(
        fit.boosted.score(val).select(F.lit("boosted").alias("model"), LABEL, "probabilidad_pago")
    )
    auc = exact_auc(both, ["model"], "probabilidad_pago", LABEL).select("model", "auc")
    decided = M.at_cutoff(both, ["model"], "probabilidad_pago", fit.settings.top_quantile)
    counts = M.confusion_counts(decided, ["model", "cutoff"], LABEL, F.col("predicted"))
    return M.with_binary_metrics(counts).join(auc, "model").select(
        "model", "n", "auc", "cutoff", "precision", "recall", "f1", "accuracy"
    )


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded model matrix: key, split, label and the numeric feature array.

    Ids, month keys, the label and datetime columns are left out; text
    attributes are one-hot or target encoded with train-only statistics;
    every remaining value is a double, with failures and nulls as 0.
    """
    prepared = MD.prepare(feature_table(spark, folder), END_TO_END)
    return prepared.matrix.select(*KEY, "split", LABEL, "features")
