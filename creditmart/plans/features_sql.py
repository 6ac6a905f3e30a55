"""DuckDB statements that state what the feature jobs return (used by the test-suite)."""

FINANCIAL_COLUMNS = [
    "Customer_ID", "Annual_Income", "Monthly_Inhand_Salary", "Num_Bank_Accounts", "Num_Credit_Card",
    "Interest_Rate", "Num_of_Loan", "Type_of_Loan", "Delay_from_due_date", "Num_of_Delayed_Payment",
    "Changed_Credit_Limit", "Num_Credit_Inquiries", "Credit_Mix", "Outstanding_Debt", "Credit_Utilization_Ratio",
    "Credit_History_Age", "Payment_of_Min_Amount", "Total_EMI_per_month", "Amount_invested_monthly",
    "Payment_Behaviour", "Monthly_Balance", "snapshot_date",
]
FINANCIAL_TEXT = {
    "Customer_ID", "Annual_Income", "Num_of_Loan", "Type_of_Loan", "Num_of_Delayed_Payment", "Changed_Credit_Limit",
    "Credit_Mix", "Outstanding_Debt", "Credit_History_Age", "Payment_of_Min_Amount", "Amount_invested_monthly",
    "Payment_Behaviour", "Monthly_Balance",
}
FINANCIAL_DOUBLE = {"Monthly_Inhand_Salary", "Num_Credit_Inquiries", "Credit_Utilization_Ratio", "Total_EMI_per_month"}
KEPT_TEXT = ["Customer_ID", "Type_of_Loan", "Credit_Mix", "Payment_of_Min_Amount", "Payment_Behaviour"]


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '_$', '')" if c in FINANCIAL_TEXT else c


def _nonneg(c: str) -> str:
    v = f"TRY_CAST({_strip(c)} AS DOUBLE)"
    return f"COALESCE({v} >= 0 AND NOT isnan({v}), FALSE)"


_ANY_NULL = " OR ".join(
    f"{c} IS NULL" + (f" OR isnan({c})" if c in FINANCIAL_DOUBLE else "") for c in FINANCIAL_COLUMNS
)
_PLACEHOLDER = "(Changed_Credit_Limit = '_' OR Credit_Mix = '_' OR Payment_Behaviour = '!@9#%8')"
_NONNEG = " AND ".join(_nonneg(c) for c in ["Num_Bank_Accounts", "Num_of_Loan", "Delay_from_due_date", "Num_of_Delayed_Payment"])

FINANCIALS_REASON = f"""
CASE WHEN {_ANY_NULL} THEN 'null_value'
     WHEN {_PLACEHOLDER} THEN 'placeholder'
     WHEN NOT ({_NONNEG}) THEN 'negative_or_not_numeric'
     WHEN {_strip('Payment_of_Min_Amount')} = 'NM' THEN 'min_amount_nm' END
"""


def _typed(c: str) -> str:
    if c in KEPT_TEXT:
        return f"{_strip(c)} AS {c}"
    if c == "snapshot_date":
        return c
    return f"TRY_CAST({_strip(c)} AS DOUBLE) AS {c}"


_HISTORY = (
    "CAST(TRY_CAST(NULLIF(regexp_extract(s_age, '(\\d+)\\s+Years', 1), '') AS INTEGER) "
    "+ TRY_CAST(NULLIF(regexp_extract(s_age, '(\\d+)\\s+Months', 1), '') AS INTEGER) / 12.0 AS DOUBLE)"
)

SILVER_FINANCIALS_SQL = f"""
SELECT {", ".join(_typed(c) for c in FINANCIAL_COLUMNS if c != "Credit_History_Age")},
       {_HISTORY} AS Credit_History_Age
FROM (SELECT *, regexp_replace(Credit_History_Age, '_$', '') AS s_age FROM financials) f
WHERE ({FINANCIALS_REASON}) IS NULL
"""

FINANCIALS_REJECTS_SQL = f"""
SELECT * FROM (SELECT *, {FINANCIALS_REASON} AS reject_reason FROM financials) r WHERE reject_reason IS NOT NULL
"""

_AGE = "TRY_CAST(regexp_replace(Age, '_$', '') AS DOUBLE)"
ATTRIBUTES_REASON = f"""
CASE WHEN Occupation IS NULL OR Occupation = '_______' THEN 'occupation_placeholder'
     WHEN NOT COALESCE({_AGE} BETWEEN 0 AND 122 AND NOT isnan({_AGE}), FALSE) THEN 'age_out_of_range' END
"""

SILVER_ATTRIBUTES_SQL = f"""
SELECT regexp_replace(Customer_ID, '_$', '') AS Customer_ID, regexp_replace(Name, '_$', '') AS Name,
       {_AGE} AS Age, regexp_replace(SSN, '_$', '') AS SSN, regexp_replace(Occupation, '_$', '') AS Occupation,
       snapshot_date
FROM attributes WHERE ({ATTRIBUTES_REASON}) IS NULL
"""

ATTRIBUTES_REJECTS_SQL = f"""
SELECT * FROM (SELECT *, {ATTRIBUTES_REASON} AS reject_reason FROM attributes) r WHERE reject_reason IS NOT NULL
"""

_FEATURES = [f"fe_{i}" for i in range(1, 21)]

SILVER_CLICKSTREAM_SQL = (
    "SELECT Customer_ID, "
    + ", ".join(f"AVG(CAST({c} AS DOUBLE)) AS {c}_mean, STDDEV_SAMP(CAST({c} AS DOUBLE)) AS {c}_std" for c in _FEATURES)
    + " FROM clickstream GROUP BY Customer_ID"
)

_GOLD_FIN = [c for c in FINANCIAL_COLUMNS if c not in ("Type_of_Loan", "snapshot_date", "Credit_History_Age")]

GOLD_FEATURES_SQL = f"""
SELECT {", ".join("f." + c for c in _GOLD_FIN)}, f.Credit_History_Age, a.Name, a.Age, a.Occupation,
       [{", ".join(f"c.{x}_mean" for x in _FEATURES)}] AS fe_mean,
       [{", ".join(f"c.{x}_std" for x in _FEATURES)}] AS fe_std
FROM ({SILVER_FINANCIALS_SQL}) f
JOIN ({SILVER_ATTRIBUTES_SQL}) a ON f.Customer_ID = a.Customer_ID
JOIN ({SILVER_CLICKSTREAM_SQL}) c ON f.Customer_ID = c.Customer_ID
"""

_RANGE = "snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01'"

FEATURE_STORE_REFRESH_SQL = (
    GOLD_FEATURES_SQL.replace("FROM financials", f"FROM (SELECT * FROM financials WHERE {_RANGE})")
    .replace("FROM attributes", f"FROM (SELECT * FROM attributes WHERE {_RANGE})")
    .replace("FROM clickstream", f"FROM (SELECT * FROM clickstream WHERE {_RANGE})")
)

INGEST_FEATURE_SOURCES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source, snapshot_date, CAST(COUNT(*) AS BIGINT) AS row_count FROM {t} WHERE {_RANGE} GROUP BY snapshot_date"
    for t in ("financials", "attributes", "clickstream")
)

CUSTOMER_PROFILE_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT Customer_ID, snapshot_date AS valid_from FROM financials)
SELECT Customer_ID, valid_from, LEAD(valid_from) OVER (PARTITION BY Customer_ID ORDER BY valid_from) AS valid_to,
       LEAD(valid_from) OVER (PARTITION BY Customer_ID ORDER BY valid_from) IS NULL AS is_current
FROM v
"""

CLICKSTREAM_LATEST_VERSION_SQL = """
SELECT DISTINCT * FROM clickstream
QUALIFY loaded_at = MAX(loaded_at) OVER (PARTITION BY Customer_ID, snapshot_date)
"""
GOLD_FEATURES_CSV_EXPORT_SQL = GOLD_FEATURES_SQL
