"""Why a customer was scored as risky: the features that raised the predicted chance of default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.models import bank as mb
from creditmart.models.boosting import BoostedModel
from creditmart.models.training import predict_probability
from creditmart.operators.loans import at_snapshot
from creditmart.plans.modeling import CLICKSTREAM_KEY, ensure_model
from creditmart.sources.tables import read_clickstream
from creditmart.sources.workspace import checkpoint_dir


def reason_codes(model: BoostedModel, clicks: DataFrame, most: int = 4) -> DataFrame:
    """Predictions of all ``clicks`` with up to ``most`` reasons each, the strongest first.

    A feature's effect is how far the prediction falls when only that feature, missing
    or not, takes its mean over the training rows. Every row is scored once as it is
    and once per feature. Features that don't raise the prediction are no reasons.
    """
    checkpoint_dir(clicks.sparkSession)
    features = model.stats.features

    def variant(changed: int):
        values = [F.lit(mean) if i == changed else F.col(c) for i, (c, mean) in enumerate(zip(features, model.stats.mean), 1)]
        return F.struct(F.lit(changed).alias("changed"), *[v.cast("double").alias(c) for v, c in zip(values, features)])

    variants = clicks.withColumn("row", F.monotonically_increasing_id()).select(
        "row", *CLICKSTREAM_KEY, F.inline(F.array(*[variant(i) for i in range(len(features) + 1)])))
    # the checkpoint fixes the row numbers
    scored = predict_probability(model, variants, "chance").select("row", *CLICKSTREAM_KEY, "changed", "chance").checkpoint()
    by_row = scored.groupBy("row", *CLICKSTREAM_KEY).agg(
        F.max(F.when(F.col("changed") == 0, F.col("chance"))).alias("model_predictions"),
        F.collect_list(F.when(F.col("changed") > 0, F.struct("changed", "chance"))).alias("without"))
    effects = F.transform("without", lambda x: F.struct(
        (F.col("model_predictions") - x["chance"]).alias("effect"), (-x["changed"]).alias("order"),
        F.element_at(F.array(*map(F.lit, features)), x["changed"]).alias("feature")))
    strongest = F.slice(F.sort_array(F.filter(effects, lambda x: x["effect"] > 0), asc=False), 1, most)
    return by_row.withColumn("found", strongest).select(
        *CLICKSTREAM_KEY, "model_predictions", F.col("found.feature").alias("reasons"), F.col("found.effect").alias("effects"))


def score_reason_codes(spark: SparkSession, source_dir: str, snapshot_date="2024-12-01") -> DataFrame:
    """The reasons behind the stored model's prediction for every clickstream row of one month."""
    bank, version = ensure_model(spark, source_dir)
    return reason_codes(mb.load_model(bank, version), at_snapshot(read_clickstream(spark, source_dir), snapshot_date))
