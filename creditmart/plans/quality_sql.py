"""DuckDB statements that state what the quality audits return (used by the test-suite)."""

_AMOUNTS = ["loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance"]

LEDGER_VALIDATION_SQL = f"""
SELECT * FROM (
  SELECT *, CASE
    WHEN Customer_ID IS NULL OR regexp_matches(Customer_ID, '^\\s|\\s$') THEN 'missing_customer'
    WHEN loan_start_date IS NULL OR {" OR ".join(f"{a} IS NULL" for a in _AMOUNTS)} THEN 'missing_value'
    WHEN {" OR ".join(f"{a} < 0" for a in _AMOUNTS)} THEN 'negative_amount'
    WHEN day(snapshot_date) <> 1 THEN 'not_month_start'
    WHEN COALESCE(installment_num < 0, FALSE) OR COALESCE(installment_num > tenure, FALSE)
      OR COALESCE(snapshot_date <> CAST(loan_start_date + to_months(installment_num) AS DATE), FALSE)
      THEN 'bad_installment' END AS rule
  FROM loan_ledger) t
WHERE rule IS NOT NULL
"""

DUPLICATE_ROWS_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count,
        CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS distinct_rows,
        CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS repeated_rows FROM {t}"""
    for t in ("loan_ledger", "financials", "attributes", "clickstream")
)

LATE_ARRIVAL_REPORT_SQL = """
WITH r AS (SELECT snapshot_date,
                  epoch_us(loaded_at) - CAST(date_diff('day', DATE '1970-01-01', snapshot_date) AS BIGINT) * 86400000000 AS delay
           FROM loan_ledger WHERE day(snapshot_date) = 1)
SELECT snapshot_date, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(SUM(CASE WHEN delay > 31 * 86400000000 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
       CAST(FLOOR(MAX(delay) / 86400000000) AS INTEGER) AS max_delay_days
FROM r GROUP BY snapshot_date
"""

SHARED_SSN_CUSTOMERS_SQL = """
SELECT SSN, CAST(COUNT(DISTINCT Customer_ID) AS BIGINT) AS customer_count, list_sort(list(DISTINCT Customer_ID)) AS customer_ids
FROM attributes WHERE regexp_full_match(SSN, '[0-9]{3}-[0-9]{2}-[0-9]{4}') AND Customer_ID IS NOT NULL
GROUP BY SSN HAVING COUNT(DISTINCT Customer_ID) >= 2
"""

_FINANCIAL_TEXT = [
    "Customer_ID", "Annual_Income", "Num_of_Loan", "Type_of_Loan", "Num_of_Delayed_Payment", "Changed_Credit_Limit",
    "Credit_Mix", "Outstanding_Debt", "Credit_History_Age", "Payment_of_Min_Amount", "Amount_invested_monthly",
    "Payment_Behaviour", "Monthly_Balance",
]
_FINANCIAL_OTHER = [
    "Monthly_Inhand_Salary", "Num_Bank_Accounts", "Num_Credit_Card", "Interest_Rate", "Delay_from_due_date",
    "Num_Credit_Inquiries", "Credit_Utilization_Ratio", "Total_EMI_per_month", "snapshot_date",
]
_ATTRIBUTE_TEXT = ["Customer_ID", "Name", "Age", "SSN", "Occupation"]
_PLACEHOLDERS = "('_', '!@9#%8', 'NM', '_______', '__10000__')"


def _column_quality(table: str, column: str, text: bool) -> str:
    suffix = f"SUM(CASE WHEN {column} LIKE '%\\_' ESCAPE '\\' THEN 1 ELSE 0 END)" if text else "0"
    placeholder = f"SUM(CASE WHEN {column} IN {_PLACEHOLDERS} THEN 1 ELSE 0 END)" if text else "0"
    return (
        f"SELECT '{table}' AS source, '{column}' AS \"column\", CAST(COUNT(*) AS BIGINT) AS row_count, "
        f"CAST(COUNT(*) - COUNT({column}) AS BIGINT) AS null_count, CAST({suffix} AS BIGINT) AS suffix_count, "
        f"CAST({placeholder} AS BIGINT) AS placeholder_count FROM {table}"
    )


FEATURE_MISSINGNESS_REPORT_SQL = " UNION ALL ".join(
    [_column_quality("financials", c, True) for c in _FINANCIAL_TEXT]
    + [_column_quality("financials", c, False) for c in _FINANCIAL_OTHER]
    + [_column_quality("attributes", c, True) for c in _ATTRIBUTE_TEXT]
    + [_column_quality("attributes", "snapshot_date", False)]
)

LOAN_HISTORY_BREAKS_SQL = """
WITH latest AS (
    SELECT DISTINCT loan_id, snapshot_date, due_amt, paid_amt, overdue_amt, balance
    FROM loan_ledger WHERE day(snapshot_date) = 1
    QUALIFY loaded_at = MAX(loaded_at) OVER (PARTITION BY loan_id, snapshot_date)
),
months AS (
    SELECT loan_id, CAST(UNNEST(generate_series(MIN(snapshot_date), MAX(snapshot_date), INTERVAL 1 MONTH)) AS DATE) AS snapshot_date
    FROM latest GROUP BY loan_id
),
pairs AS (
    SELECT l.*, GREATEST(p.overdue_amt + l.due_amt - l.paid_amt, CASE WHEN p.overdue_amt + l.due_amt - l.paid_amt IS NOT NULL THEN 0 END) AS next_overdue,
           GREATEST(p.balance - l.paid_amt, CASE WHEN p.balance - l.paid_amt IS NOT NULL THEN 0 END) AS next_balance
    FROM latest l JOIN latest p ON p.loan_id = l.loan_id AND p.snapshot_date = l.snapshot_date - INTERVAL 1 MONTH
)
SELECT loan_id, snapshot_date, 'missing_month' AS rule, CAST(NULL AS DOUBLE) AS expected, CAST(NULL AS DOUBLE) AS found
FROM months ANTI JOIN latest USING (loan_id, snapshot_date)
UNION ALL
SELECT loan_id, snapshot_date, 'overdue', ROUND(next_overdue, 2), overdue_amt FROM pairs WHERE ABS(overdue_amt - next_overdue) > 0.005
UNION ALL
SELECT loan_id, snapshot_date, 'balance', ROUND(next_balance, 2), balance FROM pairs WHERE ABS(balance - next_balance) > 0.005
"""
