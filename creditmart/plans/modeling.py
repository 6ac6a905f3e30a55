"""Modelling jobs: the modelling table, splits, scaler, metrics, training, the model bank and scoring.

The modelling table joins default labels in the development and out-of-time
windows to the clickstream of the label's own month (a left join: labels
without features keep NULL features). It is written once per workspace and
reused by every training step. Only counts, scaler statistics, metrics and
model parameters reach the Spark driver.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import logging
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from creditmart.models import bank as mb
from creditmart.models import metrics as mx
from creditmart.models import training as tr
from creditmart.models.boosting import BoostedModel
from creditmart.models.scaler import apply_scaler as scale_rows, fit_scaler as fit_stats, scaler_stats_frame
from creditmart.models.splits import TimeWindows, out_of_time_split as window_rows, stratified_folds as fold_rows, stratified_split as split_rows
from creditmart.operators.cleaning import select_by_prefix
from creditmart.operators.joins import join_splitting_hot_keys
from creditmart.operators.loans import in_date_range, in_dates
from creditmart.operators.profiling import population_stability
from creditmart.plans.labels import BackfillResult, LabelStores, backfill_label_stores
from creditmart.sources import stores as st
from creditmart.sources.schemas import FEATURE_COLUMNS, PREDICTION_COLUMNS
from creditmart.sources.tables import read_clickstream, read_ledger
from creditmart.sources.workspace import checkpoint_dir, store_root

log = logging.getLogger(__name__)

TRAIN_DATE, NEXT_TRAIN_DATE = "2024-09-01", "2024-11-01"
MODEL_VERSION_PREFIX, MODEL_SUFFIX = "credit_model_", ".pkl"
SCORE_START = "2023-01-01"
SCORE_END = "2024-12-01"
#: Clickstream rows that are equal in these are copies.
CLICKSTREAM_KEY = ["Customer_ID", "snapshot_date", "loaded_at"]

CARD_SCHEMA = StructType(
    [
        StructField("model_version", StringType()),
        StructField("train_date", DateType()),
        StructField("dev_start", DateType()),
        StructField("dev_end", DateType()),
        StructField("oot_start", DateType()),
        StructField("oot_end", DateType()),
        StructField("train_rows", LongType()),
        StructField("test_rows", LongType()),
        StructField("oot_rows", LongType()),
        StructField("train_label_rate", DoubleType()),
        StructField("test_label_rate", DoubleType()),
        StructField("oot_label_rate", DoubleType()),
        StructField("auc_train", DoubleType()),
        StructField("auc_test", DoubleType()),
        StructField("auc_oot", DoubleType()),
        StructField("gini_train", DoubleType()),
        StructField("gini_test", DoubleType()),
        StructField("gini_oot", DoubleType()),
    ]
)
CARD_COLUMNS = CARD_SCHEMA.names

PREDICTION_SCHEMA = StructType(
    [
        StructField("Customer_ID", StringType()),
        StructField("snapshot_date", DateType()),
        StructField("model_name", StringType()),
        StructField("model_predictions", DoubleType()),
    ]
)


def model_version(train_date) -> str:
    return MODEL_VERSION_PREFIX + st.to_date(train_date).strftime("%Y_%m_%d")


def bank_path(spark: SparkSession, source_dir: str) -> str:
    return os.path.join(store_root(spark, source_dir), "model_bank")


def modelling_root(spark: SparkSession, source_dir: str) -> str:
    return os.path.join(store_root(spark, source_dir), "modelling")


def predictions_store(spark: SparkSession, source_dir: str) -> str:
    return os.path.join(store_root(spark, source_dir), "gold", "predictions")


# ---------------------------------------------------------------------------
# Modelling table


def build_training_set(labels: DataFrame, clickstream: DataFrame, windows: TimeWindows) -> DataFrame:
    """Labels of the two windows left-joined to same-month clickstream rows (every matching row counts)."""
    windowed = window_rows(labels, windows).select("loan_id", "Customer_ID", "snapshot_date", "label", "window")
    clicks = select_by_prefix(clickstream, "fe_", ["Customer_ID", "snapshot_date"]).where(
        F.col("snapshot_date").between(F.lit(windows.dev_start), F.lit(windows.oot_end))
    )
    # A borrower with many loans makes a few (customer, month) keys hot; they are joined apart.
    joined = join_splitting_hot_keys(windowed, clicks, ["Customer_ID", "snapshot_date"], "left")
    return joined.select("loan_id", "Customer_ID", "snapshot_date", "label", "window", *FEATURE_COLUMNS)


def label_store(spark: SparkSession, source_dir: str) -> BackfillResult:
    """The 30dpd/6mob label store of 2023-01 .. 2024-12, brought up to date first."""
    return backfill_label_stores(spark, read_ledger(spark, source_dir), LabelStores.for_source(spark, source_dir))


def label_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return label_store(spark, source_dir).labels


def window_source(labels: BackfillResult, clickstream: DataFrame, windows: TimeWindows, whole: bool = False) -> str:
    """A text that changes when label rows or clickstream rows of the windows do (or ``whole``: any clickstream row)."""
    rows = clickstream if whole else in_date_range(clickstream, windows.dev_start, windows.oot_end)
    clicks = st.row_signatures(rows, "snapshot_date", CLICKSTREAM_KEY)
    months = {m: s for m, s in labels.sources.items() if windows.dev_start <= m <= windows.oot_end}
    return hashlib.sha1(repr((windows, sorted(months.items()), sorted(clicks.items()))).encode()).hexdigest()[:16]


def modelling_table(spark: SparkSession, source_dir: str, train_date=TRAIN_DATE) -> DataFrame:
    """The persisted modelling table of a training date, built anew when its labels or features have changed."""
    return _modelling_table(spark, source_dir, train_date)[0]


def _modelling_table(spark: SparkSession, source_dir: str, train_date) -> tuple[DataFrame, str]:
    windows, clicks = TimeWindows.for_train_date(train_date), read_clickstream(spark, source_dir)
    labels = label_store(spark, source_dir)
    source = window_source(labels, clicks, windows)
    table = st.kept_table(spark, modelling_root(spark, source_dir), f"training_set_{model_version(train_date)}", source,
                          lambda: build_training_set(labels.labels, clicks, windows))
    return table, source


def split_table(spark: SparkSession, source_dir: str, train_date=TRAIN_DATE) -> DataFrame:
    """Modelling rows with ``split`` = 'train' / 'test' (development rows) or 'oot'."""
    table = modelling_table(spark, source_dir, train_date)
    dev = split_rows(table.where(F.col("window") == "dev"))
    oot = table.where(F.col("window") == "oot").withColumn("split", F.lit("oot"))
    return dev.unionByName(oot)


# ---------------------------------------------------------------------------
# Cards


def build_card(scored: DataFrame, score: str, windows: TimeWindows, version: str, spark: SparkSession) -> DataFrame:
    """One-row model card from rows with ``split``, ``label`` and a score column."""
    stats = {r["split"]: r for r in mx.label_rate_summary(scored, "split").collect()}
    aucs = {r["split"]: r["auc"] for r in mx.roc_auc(scored, "label", score, ["split"]).collect()}

    def stat(split: str, key: str):
        row = stats.get(split)
        return None if row is None else row[key]

    row = (
        version,
        windows.train_date,
        windows.dev_start,
        windows.dev_end,
        windows.oot_start,
        windows.oot_end,
        int(stat("train", "row_count") or 0),
        int(stat("test", "row_count") or 0),
        int(stat("oot", "row_count") or 0),
        stat("train", "label_rate"),
        stat("test", "label_rate"),
        stat("oot", "label_rate"),
        aucs.get("train"),
        aucs.get("test"),
        aucs.get("oot"),
        None,
        None,
        None,
    )
    card = spark.createDataFrame([row], CARD_SCHEMA)
    # Gini is derived in Spark so it rounds halves to even like every other report.
    return card.withColumns({f"gini_{s}": mx.gini_expr(F.col(f"auc_{s}")) for s in ("train", "test", "oot")})


# ---------------------------------------------------------------------------
# Training job


def train_model_version(
    spark: SparkSession,
    source_dir: str,
    train_date=TRAIN_DATE,
    n_iter: int = 100,
) -> DataFrame:
    """Whole training job; stores model, scaler, feature order and card under the version and verifies a reload."""
    checkpoint_dir(spark)
    windows = TimeWindows.for_train_date(train_date)
    version = model_version(train_date)
    table = split_table(spark, source_dir, train_date).checkpoint()
    train = table.where(F.col("split") == "train")
    stats = fit_stats(train, FEATURE_COLUMNS)
    best, cv_score, _ = search_settings(spark, source_dir, train_date, n_iter)
    model = tr.fit_model(train, stats, best)
    log.info("best settings %s with cv score %.4f", best, cv_score)
    scored = tr.predict_probability(model, table, "probability").checkpoint()
    card = build_card(scored, "probability", windows, version, spark)
    settings = {k: str(v) for k, v in best.items()}
    full_card = card.withColumns(
        {
            "cv_score": F.lit(float(cv_score)),
            "features": F.array(*[F.lit(c) for c in FEATURE_COLUMNS]),
            "hp_params": F.create_map(*[x for k, v in settings.items() for x in (F.lit(k), F.lit(v))]),
        }
    )
    oot = scored.where(F.col("split") == "oot").drop("split").withColumnRenamed("probability", "trained_probability")
    bank = bank_path(spark, source_dir)
    mb.save_model(bank, version, model, full_card, oot)
    check = verify_model(spark, bank, version)
    if not check["same_predictions"] or check["auc_oot_stored"] != check["auc_oot_reloaded"]:
        raise RuntimeError(f"reloaded model {version} does not reproduce its results: {check}")
    return mb.load_card(spark, bank, version).select(*CARD_COLUMNS)


SEARCH_SCHEMA = StructType(
    [
        StructField("candidate", IntegerType()),
        StructField("settings", StringType()),
        StructField("cv_score", DoubleType()),
    ]
)


def search_settings(
    spark: SparkSession, source_dir: str, train_date=TRAIN_DATE, n_iter: int = 100
) -> tuple[dict, float, list[float]]:
    """The seeded random search of a training date: best settings, its score and every candidate's score.

    The search runs on the train rows with their folds and its scores are kept;
    later calls for the same modelling table read them back instead of fitting 300
    models again.
    """
    checkpoint_dir(spark)

    def search() -> DataFrame:
        train = split_table(spark, source_dir, train_date).where(F.col("split") == "train")
        stats = fit_stats(train, FEATURE_COLUMNS)
        _, _, scores, _ = tr.random_search(fold_rows(train).checkpoint(), stats, n_iter=n_iter, refit=False)
        records = [(i, json.dumps(c), float(sc)) for i, (c, sc) in enumerate(zip(tr.draw_candidates(n_iter), scores))]
        return spark.createDataFrame(records, SEARCH_SCHEMA).coalesce(1)

    _, source = _modelling_table(spark, source_dir, train_date)
    stored = st.kept_table(spark, modelling_root(spark, source_dir), f"search_{model_version(train_date)}_{n_iter}", source, search)
    rows = sorted(stored.collect(), key=lambda r: r["candidate"])
    scores = [r["cv_score"] for r in rows]
    best = max(range(len(scores)), key=lambda i: (scores[i], -i))
    return json.loads(rows[best]["settings"]), scores[best], scores


def verify_model(spark: SparkSession, bank: str, version: str) -> dict:
    """Reload a stored version and compare its OOT predictions and AUC with those stored at training time."""
    checkpoint_dir(spark)
    model = mb.load_model(bank, version)
    stored = mb.load_oot_predictions(spark, bank, version)
    # the checkpoint lets the AUC and the comparison share one scoring
    both = tr.predict_probability(model, stored, "reloaded").checkpoint()
    auc_stored = mb.load_card(spark, bank, version).select("auc_oot").collect()[0]["auc_oot"]
    auc_reloaded = mx.roc_auc(both, "label", "reloaded").collect()[0]["auc"]
    mismatches = both.where(~F.col("trained_probability").eqNullSafe(F.col("reloaded"))).count()
    return {
        "model_version": version,
        "auc_oot_stored": auc_stored,
        "auc_oot_reloaded": auc_reloaded,
        "same_predictions": mismatches == 0,
    }


def ensure_model(spark: SparkSession, source_dir: str, train_date=TRAIN_DATE) -> tuple[str, str]:
    """The bank folder and version of the stored model, training it first when absent."""
    bank = bank_path(spark, source_dir)
    version = model_version(train_date)
    if not mb.has_version(spark, bank, version):
        train_model_version(spark, source_dir, train_date)
    return bank, version


# ---------------------------------------------------------------------------
# Scoring


def score_rows(model: BoostedModel, clicks: DataFrame, version: str) -> DataFrame:
    """Predicted chance of default for clickstream rows; ``model_name`` carries the stored file name."""
    scored = tr.predict_probability(model, clicks, "model_predictions")
    return scored.select(
        "Customer_ID",
        "snapshot_date",
        F.lit(version + MODEL_SUFFIX).alias("model_name"),
        F.col("model_predictions").cast("double"),
    )


def write_scores(scored: DataFrame, store: str, version: str, months: list[dt.date]) -> dict[str, int]:
    """Replace the (model, month) prediction partitions; the partition key is the bare version."""
    rows = scored.withColumn("model_version", F.lit(version))
    return st.replace_partitions(rows, store, ["model_version", "snapshot_date"], [(version, m) for m in months])


def read_scores(spark: SparkSession, store: str, version: str) -> DataFrame:
    schema = StructType([*PREDICTION_SCHEMA.fields, StructField("model_version", StringType())])
    return st.read_store(spark, store, schema).where(F.col("model_version") == version).select(*PREDICTION_COLUMNS)


def score_months(
    spark: SparkSession, clicks: DataFrame, bank: str, version: str, store: str, months: list[dt.date],
    months_per_job: int = 12,
) -> DataFrame:
    """Score the clickstream rows of ``months`` with one model load.

    Each month remembers the model and the rows it was scored from, so a rerun only
    scores months where either has changed. A version that isn't in the bank is an
    error.
    """
    if not mb.has_version(spark, bank, version):
        raise ValueError(f"no stored model is named {version}")
    model = mb.load_model(bank, version)
    layer = f"scores_{version}"

    def key(m: dt.date) -> str:
        return st.partition_label([("model_version", version), ("snapshot_date", m)])

    month_rows = in_dates(clicks, months)
    rows = st.row_signatures(month_rows, "snapshot_date", CLICKSTREAM_KEY)
    sources = {key(m): f"{model.fingerprint()}-{rows.get(m, 'none')}" for m in months}
    done = st.finished_partitions(spark, store, layer, sources)
    pending = [m for m in months if key(m) not in done]
    for i in range(0, len(pending), months_per_job):
        group = pending[i : i + months_per_job]
        written = write_scores(score_rows(model, in_dates(clicks, group), version), store, version, group)
        st.mark_finished(spark, store, layer, written, sources)
    return read_scores(spark, store, version).where(F.col("snapshot_date").isin(months))


def version_of(model_name: str) -> str:
    """The stored version behind a model name, which may end in the file suffix ``.pkl``."""
    return model_name.removesuffix(MODEL_SUFFIX)


# ---------------------------------------------------------------------------
# Jobs over a source folder


def training_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labels of the development and out-of-time windows left-joined to same-month clickstream features."""
    return modelling_table(spark, source_dir)


def out_of_time_split(spark: SparkSession, source_dir: str, train_date=TRAIN_DATE) -> DataFrame:
    """Label rows tagged with their window ('dev' or 'oot') of a training date; others drop."""
    return window_rows(label_rows(spark, source_dir), TimeWindows.for_train_date(train_date))


def stratified_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Development rows split 80/20 into train and test with equal default shares."""
    dev = modelling_table(spark, source_dir).where(F.col("window") == "dev")
    return split_rows(dev).select("loan_id", "Customer_ID", "snapshot_date", "label", "split")


def stratified_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training rows in three class-balanced cross-validation folds."""
    train = split_table(spark, source_dir).where(F.col("split") == "train")
    return fold_rows(train).select("loan_id", "snapshot_date", "label", "fold")


def fit_scaler(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardisation statistics of the twenty features, fitted on the development rows."""
    dev = modelling_table(spark, source_dir).where(F.col("window") == "dev")
    return scaler_stats_frame(dev, FEATURE_COLUMNS)


def apply_scaler(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every modelling row with its features standardised by the development-row statistics."""
    table = modelling_table(spark, source_dir)
    stats = fit_stats(table.where(F.col("window") == "dev"), FEATURE_COLUMNS)
    return scale_rows(table, stats)


def split_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and default rate of the train, test and out-of-time sets."""
    return mx.label_rate_summary(split_table(spark, source_dir), "split")


def hard_label_auc(spark: SparkSession, source_dir: str, threshold: int = 60) -> DataFrame:
    """(TPR + TNR) / 2 per window of the fixed rule 'fe_1 >= threshold' (NULL fe_1 predicts 0)."""
    table = modelling_table(spark, source_dir)
    return mx.hard_label_auc(table, "label", F.col("fe_1") >= F.lit(threshold), ["window"])


def roc_auc_by_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact ROC AUC of fe_1 against the default label per window."""
    return mx.roc_auc(modelling_table(spark, source_dir), "label", "fe_1", ["window"])


def gini_by_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """AUC and Gini (2 * AUC - 1, 3 decimals) of fe_1 per window."""
    return mx.gini(modelling_table(spark, source_dir), "label", "fe_1", ["window"])


def model_card(spark: SparkSession, source_dir: str, train_date=TRAIN_DATE) -> DataFrame:
    """Model card of the fixed score fe_1: windows, split sizes and rates, AUC and Gini per split."""
    table = split_table(spark, source_dir, train_date)
    return build_card(table, "fe_1", TimeWindows.for_train_date(train_date), model_version(train_date), spark)


def train_boosted_trees(spark: SparkSession, source_dir: str, seed: int = 88) -> DataFrame:
    """Boosted trees fitted on the scaled train rows; predicted default probability of the OOT rows."""
    table = split_table(spark, source_dir)
    train = table.where(F.col("split") == "train")
    stats = fit_stats(train, FEATURE_COLUMNS)
    model = tr.fit_model(train, stats, tr.DEFAULT_SETTINGS, seed)
    oot = table.where(F.col("split") == "oot")
    scored = tr.predict_probability(model, oot, "probability")
    return scored.select("loan_id", "snapshot_date", "label", F.col("probability").cast("double"))


def random_search(spark: SparkSession, source_dir: str, n_iter: int = 100) -> DataFrame:
    """Best boosted-tree settings by seeded random search with three-fold cross-validation."""
    best, cv_score, scores = search_settings(spark, source_dir, TRAIN_DATE, n_iter)
    schema = StructType(
        [
            StructField("n_estimators", IntegerType()),
            StructField("max_depth", IntegerType()),
            StructField("learning_rate", DoubleType()),
            StructField("subsample", DoubleType()),
            StructField("colsample_bytree", DoubleType()),
            StructField("gamma", DoubleType()),
            StructField("min_child_weight", IntegerType()),
            StructField("reg_alpha", DoubleType()),
            StructField("reg_lambda", DoubleType()),
            StructField("cv_score", DoubleType()),
            StructField("candidates", IntegerType()),
        ]
    )
    row = (
        int(best["n_estimators"]), int(best["max_depth"]), float(best["learning_rate"]), float(best["subsample"]),
        float(best["colsample_bytree"]), float(best["gamma"]), int(best["min_child_weight"]),
        float(best["reg_alpha"]), float(best["reg_lambda"]), float(cv_score), len(scores),
    )
    return spark.createDataFrame([row], schema)


def train_credit_model(spark: SparkSession, source_dir: str, train_date=TRAIN_DATE) -> DataFrame:
    """Train, evaluate, store and re-verify the credit model of a training date; returns its card."""
    return train_model_version(spark, source_dir, train_date)


def verify_saved_model(spark: SparkSession, source_dir: str, train_date=TRAIN_DATE) -> DataFrame:
    """Reload the stored model and confirm it reproduces its OOT predictions and AUC."""
    bank, version = ensure_model(spark, source_dir, train_date)
    result = verify_model(spark, bank, version)
    schema = StructType(
        [
            StructField("model_version", StringType()),
            StructField("auc_oot_stored", DoubleType()),
            StructField("auc_oot_reloaded", DoubleType()),
            StructField("same_predictions", BooleanType()),
        ]
    )
    return spark.createDataFrame(
        [(version, result["auc_oot_stored"], result["auc_oot_reloaded"], bool(result["same_predictions"]))], schema
    )


def score_snapshot(spark: SparkSession, source_dir: str, snapshot_date="2024-12-01") -> DataFrame:
    """Score every clickstream row of one month with the stored model and replace its prediction partition."""
    bank, version = ensure_model(spark, source_dir)
    month = [st.to_date(snapshot_date)]
    return score_months(spark, read_clickstream(spark, source_dir), bank, version, predictions_store(spark, source_dir), month)


def score_with_model_version(
    spark: SparkSession, source_dir: str, snapshot_date="2024-12-01", train_dates=(TRAIN_DATE, NEXT_TRAIN_DATE)
) -> DataFrame:
    """Predictions of one month by each of several stored model versions, side by side.

    The versions of ``train_dates`` are trained first where the bank has none.
    Scoring with one replaces only its own predictions of the month.
    """
    for train_date in train_dates:
        ensure_model(spark, source_dir, train_date)
    names = [model_version(train_date) + MODEL_SUFFIX for train_date in train_dates]
    scored = [score_with_named_model(spark, source_dir, name, snapshot_date) for name in names]
    return reduce(DataFrame.unionByName, scored)


def score_with_named_model(spark: SparkSession, source_dir: str, model_name: str, snapshot_date) -> DataFrame:
    """One month scored by the stored model of this name; an unknown name is an error."""
    return score_months(spark, read_clickstream(spark, source_dir), bank_path(spark, source_dir), version_of(model_name),
                        predictions_store(spark, source_dir), [st.to_date(snapshot_date)])


def backfill_scores(spark: SparkSession, source_dir: str, start=SCORE_START, end=SCORE_END) -> DataFrame:
    """Score every month of the range with one stored model, one partition per month, resumable."""
    bank, version = ensure_model(spark, source_dir)
    months = st.month_list(start, end)
    return score_months(
        spark, read_clickstream(spark, source_dir), bank, version, predictions_store(spark, source_dir), months
    )


def score_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored predictions against realised labels per month: pairs, defaults and AUC.

    Each (customer, month) pair of a prediction row and a label row counts.
    Labels are first reduced to good/bad counts per (customer, month), so the
    pairs are weighted rather than materialised: a borrower with thousands of
    loans never multiplies rows.
    """
    scores = backfill_scores(spark, source_dir)
    labels = label_rows(spark, source_dir)
    per_key = labels.groupBy("Customer_ID", "snapshot_date").agg(
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("double").alias("_pos"),
        F.sum(F.when(F.col("label") == 1, 0).otherwise(1)).cast("double").alias("_neg"),
    )
    weighted = scores.join(per_key, ["Customer_ID", "snapshot_date"], "inner")
    totals = weighted.groupBy("snapshot_date").agg(
        (F.sum("_pos") + F.sum("_neg")).cast("long").alias("pairs"),
        F.sum("_pos").cast("long").alias("defaults"),
    )
    counts = weighted.groupBy("snapshot_date", F.col("model_predictions").alias("_score")).agg(
        F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg")
    )
    aucs = mx.auc_from_counts(counts, ["snapshot_date"])
    return totals.join(aucs, "snapshot_date", "left").select("snapshot_date", "pairs", "defaults", "auc")


def score_distribution_drift(spark: SparkSession, source_dir: str, bins: int = 10) -> DataFrame:
    """PSI of each scored month's predictions against the predictions of the out-of-time months.

    Uses the stored predictions of ``backfill_scores`` (scored first when
    missing); ten equal-width bins over the baseline range of the scores.
    """
    scores = backfill_scores(spark, source_dir)
    windows = TimeWindows.for_train_date(TRAIN_DATE)
    baseline = F.col("snapshot_date").between(F.lit(windows.oot_start), F.lit(windows.oot_end))
    months = st.month_list(SCORE_START, SCORE_END)
    drift = population_stability(scores, ["model_predictions"], baseline, F.col("snapshot_date"), months, bins)
    return drift.select("snapshot_date", "psi")
