"""DuckDB statements that state what the modelling jobs return (used by the test-suite)."""

from creditmart.plans.labels_sql import BACKFILL_LABELS_SQL, MONTH_STARTS_2023_2024, SILVER_LOANS_TEMPLATE

_FEATURES = [f"fe_{i}" for i in range(1, 21)]

OUT_OF_TIME_SPLIT_SQL = f"""
SELECT *, CASE WHEN snapshot_date BETWEEN DATE '2023-07-01' AND DATE '2024-06-30' THEN 'dev' ELSE 'oot' END AS "window"
FROM ({BACKFILL_LABELS_SQL}) l
WHERE snapshot_date BETWEEN DATE '2023-07-01' AND DATE '2024-08-31'
"""

TRAINING_SET_SQL = f"""
SELECT l.loan_id, l.Customer_ID, l.snapshot_date, l.label, l."window", {", ".join("c." + f for f in _FEATURES)}
FROM ({OUT_OF_TIME_SPLIT_SQL}) l
LEFT JOIN clickstream c ON c.Customer_ID = l.Customer_ID AND c.snapshot_date = l.snapshot_date
"""

FIT_SCALER_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS feature, CAST(COUNT({f}) AS BIGINT) AS n, AVG(CAST({f} AS DOUBLE)) AS mean,
        CASE WHEN COALESCE(STDDEV_POP(CAST({f} AS DOUBLE)), 0) = 0 THEN 1.0 ELSE STDDEV_POP(CAST({f} AS DOUBLE)) END
        AS scale FROM ({TRAINING_SET_SQL}) t WHERE "window" = 'dev'"""
    for f in _FEATURES
)

APPLY_SCALER_SQL = f"""
WITH t AS ({TRAINING_SET_SQL}),
s AS (SELECT {", ".join(
    f"AVG(CAST({f} AS DOUBLE)) AS m_{f}, CASE WHEN COALESCE(STDDEV_POP(CAST({f} AS DOUBLE)), 0) = 0 THEN 1.0 "
    f"ELSE STDDEV_POP(CAST({f} AS DOUBLE)) END AS s_{f}" for f in _FEATURES)} FROM t WHERE "window" = 'dev')
SELECT loan_id, Customer_ID, snapshot_date, label, "window",
       {", ".join(f"(CAST({f} AS DOUBLE) - m_{f}) / s_{f} AS {f}" for f in _FEATURES)}
FROM t, s
"""

HARD_LABEL_AUC_SQL = f"""
SELECT "window",
       CASE WHEN SUM(label) > 0 AND SUM(1 - label) > 0 THEN
         (SUM(CASE WHEN label = 1 AND COALESCE(fe_1 >= 60, FALSE) THEN 1 ELSE 0 END) / SUM(label)
          + SUM(CASE WHEN label = 0 AND NOT COALESCE(fe_1 >= 60, FALSE) THEN 1 ELSE 0 END) / SUM(1 - label)) / 2
       END AS hard_auc
FROM ({TRAINING_SET_SQL}) t GROUP BY "window"
"""

# Exact AUC by brute force over positive/negative score counts: ties count one half.
ROC_AUC_BY_SPLIT_SQL = f"""
WITH t AS (SELECT "window", label, CAST(fe_1 AS DOUBLE) AS s FROM ({TRAINING_SET_SQL}) x WHERE fe_1 IS NOT NULL),
c AS (SELECT "window", s, SUM(label) AS pos, SUM(1 - label) AS neg FROM t GROUP BY "window", s),
r AS (SELECT "window", s, pos, neg,
             COALESCE(SUM(neg) OVER (PARTITION BY "window" ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS below FROM c)
SELECT "window", CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0
                    THEN SUM(pos * (below + neg / 2.0)) / (SUM(pos) * SUM(neg)) END AS auc
FROM r GROUP BY "window"
"""

GINI_BY_SPLIT_SQL = f"""
SELECT "window", auc, round_even(2 * auc - 1, 3) AS gini FROM ({ROC_AUC_BY_SPLIT_SQL}) a
"""

SPLIT_SUMMARY_SQL = f"""
WITH t AS ({TRAINING_SET_SQL}),
k AS (SELECT label, COUNT(*) AS nk FROM t WHERE "window" = 'dev' GROUP BY label),
n AS (SELECT SUM(nk) AS n, SUM(nk) - CEIL(ROUND(0.2 * SUM(nk), 9)) AS m FROM k),
q AS (SELECT k.label, k.nk, FLOOR(n.m * k.nk / n.n) AS base, n.m * k.nk / n.n - FLOOR(n.m * k.nk / n.n) AS frac, n.m
      FROM k, n),
r AS (SELECT label, nk, base + CASE WHEN ROW_NUMBER() OVER (ORDER BY frac DESC, label) <= m - SUM(base) OVER () THEN 1 ELSE 0 END
             AS train_k FROM q)
SELECT 'train' AS split, CAST(SUM(train_k) AS BIGINT) AS row_count,
       round_even(SUM(train_k * label) / SUM(train_k), 2) AS label_rate FROM r
UNION ALL
SELECT 'test', CAST(SUM(nk - train_k) AS BIGINT), round_even(SUM((nk - train_k) * label) / SUM(nk - train_k), 2) FROM r
UNION ALL
SELECT 'oot', CAST(COUNT(*) AS BIGINT), round_even(AVG(label), 2) FROM t WHERE "window" = 'oot'
"""

APPLICATION_TRAINING_SET_SQL = f"""
WITH l AS (SELECT loan_id, Customer_ID, snapshot_date, CAST(CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS INTEGER) AS label,
                  CASE WHEN snapshot_date <= DATE '2024-06-30' THEN 'dev' ELSE 'oot' END AS "window", loan_start_date
           FROM ({SILVER_LOANS_TEMPLATE.format(where=MONTH_STARTS_2023_2024)}) s
           WHERE mob = 6 AND snapshot_date BETWEEN DATE '2023-07-01' AND DATE '2024-08-31'),
k AS (SELECT DISTINCT Customer_ID, loan_start_date FROM l),
b AS (SELECT k.Customer_ID, k.loan_start_date, c.snapshot_date AS feature_date, {", ".join(_FEATURES)}
      FROM k JOIN clickstream c ON c.Customer_ID = k.Customer_ID AND c.snapshot_date < k.loan_start_date
                               AND c.loaded_at < CAST(k.loan_start_date AS TIMESTAMP) AT TIME ZONE 'UTC'
      QUALIFY ROW_NUMBER() OVER (PARTITION BY k.Customer_ID, k.loan_start_date
                                 ORDER BY c.snapshot_date DESC, c.loaded_at DESC) = 1)
SELECT l.*, b.feature_date, {", ".join("b." + f for f in _FEATURES)}
FROM l LEFT JOIN b ON b.Customer_ID = l.Customer_ID AND b.loan_start_date = l.loan_start_date
"""

FEATURE_INFORMATION_VALUE_SQL = f"""
WITH t AS (SELECT * FROM ({TRAINING_SET_SQL}) x WHERE "window" = 'dev'),
v AS ({" UNION ALL ".join(f"SELECT '{f}' AS feature, {f} AS v, label FROM t" for f in _FEATURES)}),
k AS (SELECT feature, label, CASE WHEN v IS NULL THEN -1
             ELSE (10 * (RANK() OVER (PARTITION BY feature, v IS NULL ORDER BY v) - 1)) // COUNT(v) OVER (PARTITION BY feature) END AS bin FROM v),
b AS (SELECT feature, CAST(bin AS INTEGER) AS bin, COUNT(*) AS row_count, CAST(SUM(label) AS BIGINT) AS defaults FROM k GROUP BY ALL),
s AS (SELECT *, SUM(defaults) OVER f AS bad, SUM(row_count - defaults) OVER f AS good FROM b WINDOW f AS (PARTITION BY feature)),
w AS (SELECT *, CASE WHEN bad > 0 AND good > 0 THEN GREATEST((row_count - defaults) / good, 0.0001) END AS g,
             CASE WHEN bad > 0 AND good > 0 THEN GREATEST(defaults / bad, 0.0001) END AS d FROM s)
SELECT feature, bin, row_count, defaults, LN(g / d) AS woe, SUM((g - d) * LN(g / d)) OVER (PARTITION BY feature) FROM w
"""
