"""Customer feature operators: silver cleaning, quarantine tagging, clickstream moments, gold join.

Cleaning rules run in a fixed order (NULL and placeholder filters before the
suffix strip), exactly as the feature job has always applied them:

* financial profiles: (1) any NULL drops the row; (2) placeholder values in
  ``Changed_Credit_Limit``/``Credit_Mix`` ('_') or ``Payment_Behaviour``
  ('!@9#%8') drop it; (3) one trailing '_' goes from every text column, so
  '__10000__' keeps an underscore and later reads as NULL; (4) the four count
  columns must read as numbers >= 0; (5) ``Payment_of_Min_Amount`` 'NM' drops.
* demographics: placeholder or NULL ``Occupation`` drops; one trailing '_'
  goes; ``Age`` must read as a number in [0, 122].

The quarantine views tag each removed row with the first rule it fails, so
kept plus rejected rows account for every input row once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmart.functions.text import parse_years_months, reads_as_non_negative, reads_in_range, strip_one_trailing
from creditmart.operators.cleaning import any_missing, cast_all_except, is_sentinel, strip_trailing_marker
from creditmart.sources.schemas import FEATURE_COLUMNS

FINANCIAL_PLACEHOLDERS = {
    "Changed_Credit_Limit": ["_"],
    "Credit_Mix": ["_"],
    "Payment_Behaviour": ["!@9#%8"],
}
NON_NEGATIVE_COLUMNS = ["Num_Bank_Accounts", "Num_of_Loan", "Delay_from_due_date", "Num_of_Delayed_Payment"]
FINANCIAL_TEXT_COLUMNS = ["Customer_ID", "Type_of_Loan", "Credit_Mix", "Payment_of_Min_Amount", "Payment_Behaviour"]
OCCUPATION_PLACEHOLDER = "_______"
AGE_RANGE = (0.0, 122.0)

# Financial columns the gold table leaves out (SSN is left out with the other demographics).
GOLD_DROPPED_FINANCIALS = ["Type_of_Loan", "snapshot_date"]


# ---------------------------------------------------------------------------
# Financial profiles


def _stripped(df: DataFrame, name: str) -> Column:
    """The value of a column after the one-underscore strip (text columns only)."""
    field = df.schema[name]
    return strip_one_trailing(F.col(name)) if field.dataType.typeName() == "string" else F.col(name)


def financials_reject_reason(df: DataFrame) -> Column:
    """First failed financial cleaning rule, or NULL when the row is kept."""
    stripped_ok = F.lit(True)
    for c in NON_NEGATIVE_COLUMNS:
        stripped_ok = stripped_ok & reads_as_non_negative(_stripped(df, c))
    return (
        F.when(any_missing(df), F.lit("null_value"))
        .when(is_sentinel(FINANCIAL_PLACEHOLDERS), F.lit("placeholder"))
        .when(~stripped_ok, F.lit("negative_or_not_numeric"))
        .when(_stripped(df, "Payment_of_Min_Amount") == F.lit("NM"), F.lit("min_amount_nm"))
    )


def type_financials(cleaned: DataFrame) -> DataFrame:
    """Parse credit history age (moved to the last column) and cast numbers to double."""
    with_age = cleaned.withColumn("_history_age", parse_years_months(F.col("Credit_History_Age")))
    with_age = with_age.drop("Credit_History_Age").withColumnRenamed("_history_age", "Credit_History_Age")
    return cast_all_except(with_age, "double", [*FINANCIAL_TEXT_COLUMNS, "snapshot_date"])


def silver_financials(df: DataFrame) -> DataFrame:
    """Cleaned and typed financial profiles; one row per surviving input row, repeats kept."""
    kept = df.where(financials_reject_reason(df).isNull())
    return type_financials(strip_trailing_marker(kept))


def financials_rejects(df: DataFrame) -> DataFrame:
    """Financial rows removed by cleaning, unchanged, with the first failed rule as ``reject_reason``."""
    return df.withColumn("reject_reason", financials_reject_reason(df)).where(F.col("reject_reason").isNotNull())


# ---------------------------------------------------------------------------
# Demographics


def attributes_reject_reason(df: DataFrame) -> Column:
    occupation = F.col("Occupation")
    return F.when(occupation.isNull() | (occupation == F.lit(OCCUPATION_PLACEHOLDER)), F.lit("occupation_placeholder")).when(
        ~reads_in_range(_stripped(df, "Age"), *AGE_RANGE), F.lit("age_out_of_range")
    )


def silver_attributes(df: DataFrame) -> DataFrame:
    """Cleaned demographics: Age as a double, snapshot_date a date, everything else text."""
    kept = strip_trailing_marker(df.where(attributes_reject_reason(df).isNull()))
    typed = kept.withColumn("Age", F.col("Age").try_cast("double"))
    return typed.select(
        *[F.col(c) if c in ("Age", "snapshot_date") else F.col(c).cast("string").alias(c) for c in typed.columns]
    )


def attributes_rejects(df: DataFrame) -> DataFrame:
    return df.withColumn("reject_reason", attributes_reject_reason(df)).where(F.col("reject_reason").isNotNull())


# ---------------------------------------------------------------------------
# Clickstream


def feature_moments(df: DataFrame, key: str = "Customer_ID", features: list[str] | None = None) -> DataFrame:
    """Per key, the mean and sample deviation of each feature (``<c>_mean``, ``<c>_std``).

    Every row counts -- all months, versions and repeats. The deviation is NULL
    with fewer than two values. One hash aggregate with map-side combine.
    """
    features = features or [c for c in df.columns if c.startswith("fe_")]
    aggs = []
    for c in features:
        aggs.append(F.avg(F.col(c).cast("double")).alias(f"{c}_mean"))
        aggs.append(F.stddev_samp(F.col(c).cast("double")).alias(f"{c}_std"))
    return df.groupBy(key).agg(*aggs)


def silver_clickstream(df: DataFrame) -> DataFrame:
    return feature_moments(df, "Customer_ID", FEATURE_COLUMNS)


# ---------------------------------------------------------------------------
# Gold


def gold_features(financials: DataFrame, attributes: DataFrame, clicks: DataFrame) -> DataFrame:
    """Wide customer table: inner join of the three silver tables on ``Customer_ID`` alone.

    Dates are ignored (a profile of any month joins clickstream averaged over
    all months), repeated keys multiply and customers missing from any table
    vanish. ``SSN``, both ``snapshot_date`` columns and ``Type_of_Loan`` are
    left out; the clickstream moments become two 20-element arrays.
    """
    fin = financials.drop(*GOLD_DROPPED_FINANCIALS)
    attrs = attributes.select("Customer_ID", "Name", "Age", "Occupation")
    moments = clicks.select(
        "Customer_ID",
        F.array(*[F.col(f"{c}_mean") for c in FEATURE_COLUMNS]).alias("fe_mean"),
        F.array(*[F.col(f"{c}_std") for c in FEATURE_COLUMNS]).alias("fe_std"),
    )
    return fin.join(attrs, "Customer_ID", "inner").join(moments, "Customer_ID", "inner")


def flatten_feature_arrays(gold: DataFrame) -> DataFrame:
    """Spread ``fe_mean``/``fe_std`` into ``fe_1_mean, fe_1_std, ..., fe_20_std`` (for text exports)."""
    base = [c for c in gold.columns if c not in ("fe_mean", "fe_std")]
    spread = []
    for i, c in enumerate(FEATURE_COLUMNS):
        spread.append(F.col("fe_mean")[i].alias(f"{c}_mean"))
        spread.append(F.col("fe_std")[i].alias(f"{c}_std"))
    return gold.select(*base, *spread)


def feature_means_wide(gold: DataFrame) -> DataFrame:
    """Gold rows with ``fe_1_mean .. fe_20_mean`` as plain columns (for profiling)."""
    return gold.select("*", *[F.col("fe_mean")[i].alias(f"{c}_mean") for i, c in enumerate(FEATURE_COLUMNS)])
