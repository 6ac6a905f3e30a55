"""DuckDB statements that state what the label jobs return.

They run over views named after the raw tables (``loan_ledger``, ...) and are
used by the test-suite to check the Spark jobs on the same inputs. DuckDB
divides 32-bit floats as floats, so the amounts are widened to DOUBLE after
narrowing, exactly as the Spark job divides them.
"""

# Silver rules applied to ledger rows selected by {where}.
SILVER_LOANS_TEMPLATE = """
WITH typed AS (
  SELECT loan_id, Customer_ID, loan_start_date, tenure, installment_num,
         CAST(loan_amt AS FLOAT) AS loan_amt, CAST(due_amt AS FLOAT) AS due_amt,
         CAST(paid_amt AS FLOAT) AS paid_amt, CAST(overdue_amt AS FLOAT) AS overdue_amt,
         CAST(balance AS FLOAT) AS balance, snapshot_date, loaded_at
  FROM loan_ledger WHERE {where}
), missed AS (
  SELECT *, COALESCE(TRY_CAST(CEIL(CAST(overdue_amt AS DOUBLE) / NULLIF(CAST(due_amt AS DOUBLE), 0)) AS INTEGER), 0)
            AS installments_missed
  FROM typed
), filled AS (
  SELECT loan_id, Customer_ID, loan_start_date,
         COALESCE(tenure, 0) AS tenure, COALESCE(installment_num, 0) AS installment_num,
         COALESCE(loan_amt, 0) AS loan_amt, COALESCE(due_amt, 0) AS due_amt,
         COALESCE(paid_amt, 0) AS paid_amt, COALESCE(overdue_amt, 0) AS overdue_amt,
         COALESCE(balance, 0) AS balance, snapshot_date, loaded_at,
         COALESCE(installment_num, 0) AS mob, installments_missed
  FROM missed
), dated AS (
  SELECT *, CASE WHEN installments_missed > 0
                 THEN CAST(snapshot_date - to_months(installments_missed) AS DATE) END AS first_missed_date
  FROM filled
)
SELECT loan_id, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt,
       overdue_amt, balance, snapshot_date, loaded_at, mob, installments_missed, first_missed_date,
       CAST(CASE WHEN overdue_amt > 0 THEN date_diff('day', first_missed_date, snapshot_date) ELSE 0 END AS INTEGER)
         AS dpd
FROM dated
"""

MONTH_STARTS_2023_2024 = "snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' AND day(snapshot_date) = 1"

SILVER_LOANS_SQL = SILVER_LOANS_TEMPLATE.format(where="snapshot_date = DATE '2024-06-01'")

GOLD_LABELS_SQL = f"""
SELECT loan_id, Customer_ID, CAST(CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS INTEGER) AS label,
       '30dpd_6mob' AS label_def, snapshot_date
FROM ({SILVER_LOANS_SQL}) s WHERE mob = 6
"""

BACKFILL_LABELS_SQL = f"""
SELECT loan_id, Customer_ID, CAST(CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS INTEGER) AS label,
       '30dpd_6mob' AS label_def, snapshot_date
FROM ({SILVER_LOANS_TEMPLATE.format(where=MONTH_STARTS_2023_2024)}) s WHERE mob = 6
"""

INGEST_LEDGER_SNAPSHOT_SQL = "SELECT * FROM loan_ledger WHERE snapshot_date = DATE '2024-06-01'"

MONTH_SPINE_SQL = """
WITH spine AS (
  SELECT CAST(d AS DATE) AS snapshot_date
  FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) t(d)
)
SELECT s.snapshot_date, CAST(COUNT(l.snapshot_date) AS BIGINT) AS ledger_rows
FROM spine s LEFT JOIN loan_ledger l ON l.snapshot_date = s.snapshot_date
GROUP BY s.snapshot_date
"""

SNAPSHOT_ROW_COUNTS_SQL = """
SELECT snapshot_date, CAST(COUNT(*) AS BIGINT) AS row_count FROM loan_ledger GROUP BY snapshot_date
"""

LEDGER_LATEST_VERSION_SQL = """
SELECT DISTINCT loan_id, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt,
       overdue_amt, balance, snapshot_date, loaded_at
FROM loan_ledger
QUALIFY loaded_at = MAX(loaded_at) OVER (PARTITION BY loan_id, snapshot_date)
"""

LABEL_DEFINITION_GRID_SQL = f"""
WITH s AS ({SILVER_LOANS_TEMPLATE.format(where=MONTH_STARTS_2023_2024)}),
defs AS (SELECT t, m FROM (VALUES (30), (60), (90)) a(t), (VALUES (3), (6)) b(m))
SELECT CAST(t AS VARCHAR) || 'dpd_' || CAST(m AS VARCHAR) || 'mob' AS label_def, snapshot_date,
       CAST(COUNT(*) AS BIGINT) AS label_rows,
       CAST(SUM(CASE WHEN dpd >= t THEN 1 ELSE 0 END) AS BIGINT) AS bad_labels
FROM s JOIN defs ON s.mob = defs.m
GROUP BY 1, 2
"""

INCREMENTAL_LABEL_REFRESH_SQL = f"""
WITH affected AS (
  SELECT DISTINCT snapshot_date FROM loan_ledger
  WHERE {MONTH_STARTS_2023_2024} AND loaded_at > TIMESTAMPTZ '2025-01-01 00:00:00+00'
)
SELECT l.* FROM ({BACKFILL_LABELS_SQL}) l JOIN affected a USING (snapshot_date)
"""

FIRST_DEFAULT_PER_LOAN_SQL = f"""
SELECT loan_id, MIN(snapshot_date) AS first_default_date,
       CAST(arg_min(mob, (snapshot_date, mob)) AS INTEGER) AS mob_at_default
FROM ({SILVER_LOANS_TEMPLATE.format(where="day(snapshot_date) = 1")}) s
WHERE dpd >= 30
GROUP BY loan_id
"""

BACKFILL_PROGRESS_SQL = f"""
WITH s AS ({SILVER_LOANS_TEMPLATE.format(where=MONTH_STARTS_2023_2024)}),
m AS (SELECT CAST(d AS DATE) AS snapshot_date
      FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) t(d))
SELECT 'bronze' AS layer, m.snapshot_date, CAST(NULL AS VARCHAR) AS label_def, CAST(COUNT(s.loan_id) AS BIGINT) AS row_count
FROM m LEFT JOIN s ON s.snapshot_date = m.snapshot_date GROUP BY m.snapshot_date
UNION ALL
SELECT 'silver', m.snapshot_date, NULL, CAST(COUNT(s.loan_id) AS BIGINT)
FROM m LEFT JOIN s ON s.snapshot_date = m.snapshot_date GROUP BY m.snapshot_date
UNION ALL
SELECT 'gold', m.snapshot_date, '30dpd_6mob', CAST(COUNT(s.loan_id) AS BIGINT)
FROM m LEFT JOIN s ON s.snapshot_date = m.snapshot_date AND s.mob = 6 GROUP BY m.snapshot_date
"""

# The load that a ledger row came with stands in for its loading time.
REPLAY_MONTHLY_LOADS_SQL = f"""
WITH s AS (SELECT *, CAST(date_trunc('month', loaded_at AT TIME ZONE 'UTC') AS DATE) AS load_month
           FROM ({SILVER_LOANS_TEMPLATE.format(where=MONTH_STARTS_2023_2024)}) x),
n AS (SELECT load_month, snapshot_date, COUNT(*) AS loaded_rows, COUNT(*) FILTER (mob = 6) AS added,
             COUNT(*) FILTER (mob = 6 AND dpd >= 30) AS bad
      FROM s GROUP BY ALL)
SELECT load_month, snapshot_date, loaded_rows,
       CAST(SUM(added) OVER w - added AS BIGINT) AS label_rows_before, CAST(SUM(added) OVER w AS BIGINT) AS label_rows_after,
       CAST(SUM(bad) OVER w AS BIGINT) AS defaults_after
FROM n WINDOW w AS (PARTITION BY snapshot_date ORDER BY load_month)
"""

LABEL_BACKFILL_AUDIT_SQL = f"""
WITH m AS ({MONTH_SPINE_SQL}),
g AS (SELECT snapshot_date, COUNT(*) AS n FROM loan_ledger WHERE installment_num = 6 GROUP BY snapshot_date)
SELECT m.snapshot_date, ledger_rows, ledger_rows, ledger_rows, COALESCE(n, 0), COALESCE(n, 0), FALSE
FROM m LEFT JOIN g USING (snapshot_date)
"""
