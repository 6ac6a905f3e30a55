"""DuckDB statements that state what the portfolio reports return (used by the test-suite)."""

from creditmart.plans.features_sql import SILVER_ATTRIBUTES_SQL, SILVER_FINANCIALS_SQL
from creditmart.plans.labels_sql import BACKFILL_LABELS_SQL, MONTH_STARTS_2023_2024, SILVER_LOANS_TEMPLATE

_LATEST = """(SELECT DISTINCT * FROM loan_ledger WHERE day(snapshot_date) = 1
   QUALIFY loaded_at = MAX(loaded_at) OVER (PARTITION BY loan_id, snapshot_date))"""

CURRENT_SILVER = SILVER_LOANS_TEMPLATE.format(where="TRUE").replace("FROM loan_ledger", f"FROM {_LATEST} cur")

VINTAGE_DEFAULT_CURVE_SQL = f"""
WITH s AS ({CURRENT_SILVER}),
lm AS (SELECT loan_start_date AS vintage, mob, loan_id, MAX(CASE WHEN dpd >= 30 THEN 1 ELSE 0 END) AS bad
       FROM s WHERE loan_start_date IS NOT NULL GROUP BY 1, 2, 3),
e AS (SELECT *, MAX(bad) OVER (PARTITION BY vintage, loan_id ORDER BY mob ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      AS ever_bad FROM lm)
SELECT vintage, mob, CAST(COUNT(*) AS BIGINT) AS loans, CAST(SUM(bad) AS BIGINT) AS bad_loans,
       CAST(SUM(ever_bad) AS BIGINT) AS ever_bad_loans, SUM(bad) / COUNT(*) AS bad_rate
FROM e GROUP BY vintage, mob
"""

PORTFOLIO_MONTHLY_SUMMARY_SQL = f"""
SELECT snapshot_date, CAST(COUNT(DISTINCT loan_id) AS BIGINT) AS active_loans,
       SUM(CAST(balance AS DOUBLE)) AS total_balance,
       SUM(CASE WHEN overdue_amt > 0 THEN CAST(overdue_amt AS DOUBLE) ELSE 0 END) AS total_overdue,
       CAST(COUNT(DISTINCT CASE WHEN dpd >= 30 THEN loan_id END) AS BIGINT) AS delinquent_loans
FROM ({CURRENT_SILVER}) s GROUP BY snapshot_date
"""

_BUCKET = "CASE WHEN {m} <= 0 THEN '0' WHEN {m} = 1 THEN '1' WHEN {m} = 2 THEN '2' ELSE '3+' END"

DELINQUENCY_ROLL_RATES_SQL = f"""
WITH s AS ({CURRENT_SILVER})
SELECT c.snapshot_date, {_BUCKET.format(m="p.installments_missed")} AS from_bucket,
       {_BUCKET.format(m="c.installments_missed")} AS to_bucket, CAST(COUNT(*) AS BIGINT) AS loans
FROM s c JOIN s p ON p.loan_id = c.loan_id AND CAST(p.snapshot_date + INTERVAL 1 MONTH AS DATE) = c.snapshot_date
GROUP BY 1, 2, 3
"""

CUSTOMER_RISK_PROFILE_SQL = f"""
SELECT Customer_ID, CAST(COUNT(DISTINCT loan_id) AS BIGINT) AS loans, MAX(dpd) AS max_dpd,
       CAST(COUNT(DISTINCT CASE WHEN dpd >= 30 THEN loan_id END) AS BIGINT) AS defaulted_loans,
       MAX(snapshot_date) AS last_snapshot_date
FROM ({CURRENT_SILVER}) s WHERE Customer_ID IS NOT NULL GROUP BY Customer_ID
"""

EXPOSURE_BY_OCCUPATION_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM ({SILVER_ATTRIBUTES_SQL}) x
           QUALIFY snapshot_date = MAX(snapshot_date) OVER (PARTITION BY Customer_ID)),
l AS (SELECT * FROM ({CURRENT_SILVER}) s WHERE snapshot_date = DATE '2024-12-01')
SELECT a.Occupation, CAST(COUNT(DISTINCT l.Customer_ID) AS BIGINT) AS customers,
       CAST(COUNT(DISTINCT l.loan_id) AS BIGINT) AS loans, SUM(CAST(l.balance AS DOUBLE)) AS total_balance
FROM l LEFT JOIN a ON a.Customer_ID = l.Customer_ID GROUP BY a.Occupation
"""

EXPOSURE_BY_PERSON_SQL = f"""
WITH RECURSIVE l AS (
    SELECT * FROM ({CURRENT_SILVER}) s WHERE snapshot_date = DATE '2024-12-01' AND Customer_ID IS NOT NULL
),
known AS (SELECT Customer_ID FROM attributes WHERE Customer_ID IS NOT NULL UNION SELECT Customer_ID FROM l),
held AS (
    SELECT DISTINCT SSN, TRIM(Customer_ID, ' ') AS number FROM attributes
    WHERE Customer_ID IS NOT NULL AND regexp_full_match(SSN, '[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}')
),
links AS (SELECT DISTINCT x.number AS a, y.number AS b FROM held x JOIN held y USING (SSN)),
reached AS (
    SELECT DISTINCT TRIM(Customer_ID, ' ') AS a, TRIM(Customer_ID, ' ') AS b FROM known
    UNION SELECT reached.a, links.b FROM reached JOIN links ON links.a = reached.b
),
person AS (SELECT a, MIN(b) AS person FROM reached GROUP BY a),
numbers AS (SELECT Customer_ID, person FROM known JOIN person ON a = TRIM(Customer_ID, ' ')),
owed AS (
    SELECT person, COUNT(DISTINCT loan_id) AS loans, SUM(CAST(balance AS DOUBLE)) AS total_balance
    FROM l JOIN numbers USING (Customer_ID) GROUP BY person
)
SELECT MIN(Customer_ID) AS person_id, LIST(Customer_ID ORDER BY Customer_ID) AS customer_ids,
       CAST(COALESCE(ANY_VALUE(loans), 0) AS BIGINT) AS loans, COALESCE(ANY_VALUE(total_balance), 0) AS total_balance
FROM numbers LEFT JOIN owed USING (person) GROUP BY person
"""

DEFAULT_RATE_BY_SEGMENT_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM ({SILVER_FINANCIALS_SQL}) x
           QUALIFY snapshot_date = MAX(snapshot_date) OVER (PARTITION BY Customer_ID)),
l AS ({BACKFILL_LABELS_SQL})
SELECT f.Credit_Mix, CAST(COUNT(*) AS BIGINT) AS labels, CAST(SUM(l.label) AS BIGINT) AS defaults,
       SUM(l.label) / COUNT(*) AS default_rate
FROM l LEFT JOIN f ON f.Customer_ID = l.Customer_ID GROUP BY f.Credit_Mix
"""

_MATURED = f"""({SILVER_LOANS_TEMPLATE.format(where=MONTH_STARTS_2023_2024)}) s WHERE loan_start_date < DATE '2024-01-01'"""

BAD_RATE_BY_MOB_SQL = f"""
SELECT mob, CAST(COUNT(*) AS BIGINT) AS row_count, AVG(CASE WHEN dpd >= 30 THEN 1.0 ELSE 0.0 END) AS bad_rate
FROM {_MATURED} GROUP BY mob
"""

FINAL_OUTCOME_BAD_RATE_SQL = f"""
SELECT loan_start_date, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(SUM(CASE WHEN dpd >= 30 THEN 1 ELSE 0 END) AS BIGINT) AS bad_rows,
       SUM(CASE WHEN dpd >= 30 THEN 1 ELSE 0 END) / COUNT(*) AS bad_rate
FROM {_MATURED} AND installment_num = 10 GROUP BY loan_start_date
"""

ROLL_RATE_MATRIX_SHARES_SQL = f"""
WITH r AS ({DELINQUENCY_ROLL_RATES_SQL}),
f AS (SELECT snapshot_date, from_bucket, CAST(SUM(loans) AS BIGINT) AS from_loans FROM r GROUP BY ALL),
t AS (SELECT * FROM f, (VALUES ('0'), ('1'), ('2'), ('3+')) b(to_bucket))
SELECT t.snapshot_date, t.from_bucket, t.to_bucket, COALESCE(r.loans, 0), from_loans, COALESCE(r.loans, 0) / from_loans
FROM t LEFT JOIN r USING (snapshot_date, from_bucket, to_bucket)
"""

PRODUCT_SEGMENT_REPORT_SQL = f"""
WITH p AS (SELECT DISTINCT loan_id, product, channel FROM loan_products
           QUALIFY loaded_at = MAX(loaded_at) OVER (PARTITION BY loan_id)),
s AS (SELECT s.*, p.product, p.channel FROM ({CURRENT_SILVER}) s LEFT JOIN p ON p.loan_id = s.loan_id)
SELECT snapshot_date, CASE GROUPING(product, channel) WHEN 0 THEN 'segment' WHEN 1 THEN 'product' WHEN 2 THEN 'channel' ELSE 'total' END,
       product, channel, COUNT(*), SUM(CAST(balance AS DOUBLE)),
       SUM(CASE WHEN overdue_amt > 0 THEN CAST(overdue_amt AS DOUBLE) ELSE 0 END), COUNT(*) FILTER (dpd >= 30),
       COUNT(*) FILTER (dpd >= 30) / COUNT(*)
FROM s GROUP BY GROUPING SETS ((snapshot_date, product, channel), (snapshot_date, product), (snapshot_date, channel), (snapshot_date))
"""
