"""DuckDB statements that state what the profiling report returns (used by the test-suite)."""

from creditmart.plans.features_sql import GOLD_FEATURES_SQL
from creditmart.plans.labels_sql import BACKFILL_LABELS_SQL

OCCUPATION_COUNTS_SQL = f"""
SELECT Occupation, CAST(COUNT(*) AS BIGINT) AS row_count FROM ({GOLD_FEATURES_SQL}) g
WHERE Occupation IS NOT NULL GROUP BY Occupation
"""

INCOME_QUANTILE_99_SQL = f"""
SELECT CAST(0.99 AS DOUBLE) AS quantile, quantile_cont(Annual_Income, 0.99) AS value FROM ({GOLD_FEATURES_SQL}) g
"""

_MEANS = [f"fe_{i}_mean" for i in range(1, 21)]
_WIDE = f"(SELECT *, {', '.join(f'fe_mean[{i}] AS fe_{i}_mean' for i in range(1, 21))} FROM ({GOLD_FEATURES_SQL}) g0)"

def _pair(x: str, y: str) -> str:
    value = "1.0" if x == y else f"COVAR_SAMP({x}, {y}) / (STDDEV_SAMP({x}) * STDDEV_SAMP({y}))"
    corr = f"CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP({x}) > 0 AND STDDEV_SAMP({y}) > 0 THEN {value} END"
    return f"{{'col_a': '{x}', 'col_b': '{y}', 'corr': CAST({corr} AS DOUBLE)}}"


_PAIRS = ", ".join(_pair(x, y) for x in _MEANS for y in _MEANS)
_COMPLETE = " AND ".join(f"{m} IS NOT NULL" for m in _MEANS)

FEATURE_MEAN_CORRELATION_SQL = f"""
WITH c AS (SELECT * FROM {_WIDE} w WHERE {_COMPLETE}),
a AS (SELECT [{_PAIRS}] AS pairs FROM c)
SELECT unnest(pairs, recursive := true) FROM a
"""

LABEL_FEATURE_COVERAGE_SQL = f"""
WITH l AS ({BACKFILL_LABELS_SQL}),
k AS (SELECT DISTINCT Customer_ID, snapshot_date FROM clickstream)
SELECT l.snapshot_date, CAST(COUNT(*) AS BIGINT) AS label_rows,
       CAST(COUNT(k.Customer_ID) AS BIGINT) AS with_features,
       CAST(COUNT(*) - COUNT(k.Customer_ID) AS BIGINT) AS without_features
FROM l LEFT JOIN k ON k.Customer_ID = l.Customer_ID AND k.snapshot_date = l.snapshot_date
GROUP BY l.snapshot_date
"""

_PROFILED = [
    "Age", "Annual_Income", "Monthly_Inhand_Salary", "Monthly_Balance", "Amount_invested_monthly",
    "Num_Bank_Accounts", "Num_Credit_Card", "Num_of_Loan", "Outstanding_Debt", "Total_EMI_per_month",
    "Credit_Utilization_Ratio", *_MEANS,
]
_VALUES = f"""(UNPIVOT (SELECT {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _PROFILED)} FROM {_WIDE} w)
              ON COLUMNS(*) INTO NAME feature VALUE x)"""


def _histogram(values: str) -> str:
    """30 equal-width bins per feature over (feature, x) rows; a constant feature spans value +- 0.5."""
    return f"""
WITH v AS (SELECT feature, x FROM {values} vv WHERE x IS NOT NULL),
e AS (SELECT feature, CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS st,
             CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS en FROM v GROUP BY feature),
w AS (SELECT feature, st, (en - st) / 30 AS w FROM e),
c AS (SELECT v.feature, LEAST(GREATEST(CAST(FLOOR((v.x - w.st) / w.w) AS INTEGER), 0), 29) AS bin, COUNT(*) AS n
      FROM v JOIN w ON v.feature = w.feature GROUP BY 1, 2),
s AS (SELECT w.feature, CAST(r.range AS INTEGER) AS bin, w.st, w.w FROM w, range(30) r)
SELECT s.feature, s.bin, s.st + s.bin * s.w AS bin_start, s.st + (s.bin + 1) * s.w AS bin_end,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS count
FROM s LEFT JOIN c ON c.feature = s.feature AND c.bin = s.bin
"""


FEATURE_HISTOGRAMS_SQL = _histogram(_VALUES)

TRIMMED_INCOME_HISTOGRAM_SQL = f"""
SELECT bin, bin_start, bin_end, count FROM ({_histogram(f'''(SELECT 'Annual_Income' AS feature, Annual_Income AS x
    FROM ({GOLD_FEATURES_SQL}) g
    WHERE Annual_Income <= (SELECT quantile_cont(Annual_Income, 0.99) FROM ({GOLD_FEATURES_SQL}) g2))''')}) h
"""

FEATURE_DENSITY_SQL = f"""
WITH v AS (SELECT feature, x FROM {_VALUES} vv WHERE x IS NOT NULL),
p AS (SELECT feature, COUNT(*) AS n, MIN(x) AS lo, MAX(x) AS hi, STDDEV_SAMP(x) * POW(COUNT(*), -0.2) AS h
      FROM v GROUP BY feature HAVING COUNT(*) >= 2 AND MAX(x) > MIN(x) AND STDDEV_SAMP(x) > 0),
g AS (SELECT p.*, CAST(r.range AS INTEGER) AS point, p.lo + r.range * ((p.hi - p.lo) / 199) AS gx FROM p, range(200) r),
d AS (SELECT g.feature, g.point, g.gx, g.n, g.h, g.lo, g.hi,
             SUM(EXP(-0.5 * ((g.gx - v.x) / g.h) * ((g.gx - v.x) / g.h))) / (g.n * g.h * SQRT(2 * PI())) AS density
      FROM g JOIN v ON v.feature = g.feature GROUP BY 1, 2, 3, 4, 5, 6, 7)
SELECT feature, point, gx AS x, density, density * n * ((hi - lo) / 30) AS scaled FROM d
"""

_PSI_MONTHS = ", ".join(f"DATE '2024-{m:02d}-01'" for m in range(7, 13))
_CLICK_VALUES = f"""(UNPIVOT (SELECT snapshot_date, {", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in [f"fe_{i}" for i in range(1, 21)])}
                   FROM clickstream) ON {", ".join(f"fe_{i}" for i in range(1, 21))} INTO NAME feature VALUE x)"""

FEATURE_DRIFT_PSI_SQL = f"""
WITH v AS (SELECT snapshot_date, feature, x FROM {_CLICK_VALUES} cv WHERE x IS NOT NULL),
r AS (SELECT feature, MIN(x) AS lo, MAX(x) AS hi FROM v
      WHERE snapshot_date BETWEEN DATE '2023-07-01' AND DATE '2024-06-30' GROUP BY feature),
b AS (SELECT v.snapshot_date, v.feature,
             CASE WHEN r.hi = r.lo THEN CASE WHEN v.x <= r.lo THEN 0 ELSE 9 END
                  ELSE LEAST(GREATEST(CAST(FLOOR((v.x - r.lo) / ((r.hi - r.lo) / 10)) AS INTEGER), 0), 9) END AS bin,
             v.snapshot_date BETWEEN DATE '2023-07-01' AND DATE '2024-06-30' AS is_base
      FROM v JOIN r ON r.feature = v.feature),
q AS (SELECT feature, bin, COUNT(*) AS qn FROM b WHERE is_base GROUP BY 1, 2),
pc AS (SELECT feature, snapshot_date, bin, COUNT(*) AS pn FROM b WHERE snapshot_date IN ({_PSI_MONTHS}) GROUP BY 1, 2, 3),
months AS (SELECT DISTINCT feature, snapshot_date FROM pc),
s AS (SELECT m.feature, m.snapshot_date, CAST(k.range AS INTEGER) AS bin FROM months m, range(10) k),
f AS (SELECT s.feature, s.snapshot_date, s.bin, COALESCE(pc.pn, 0) AS pn, COALESCE(q.qn, 0) AS qn
      FROM s LEFT JOIN pc ON pc.feature = s.feature AND pc.snapshot_date = s.snapshot_date AND pc.bin = s.bin
             LEFT JOIN q ON q.feature = s.feature AND q.bin = s.bin),
sh AS (SELECT feature, snapshot_date,
              GREATEST(pn / SUM(pn) OVER (PARTITION BY feature, snapshot_date), 0.0001) AS p,
              GREATEST(qn / SUM(qn) OVER (PARTITION BY feature, snapshot_date), 0.0001) AS q FROM f)
SELECT feature, snapshot_date, SUM((p - q) * LN(p / q)) AS psi FROM sh GROUP BY 1, 2
"""
