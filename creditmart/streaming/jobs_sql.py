"""DuckDB statements that state what the streaming jobs hold once their input is drained."""

from creditmart.plans.features_sql import SILVER_CLICKSTREAM_SQL
from creditmart.plans.labels_sql import SILVER_LOANS_TEMPLATE

_MONTH_STARTS_SILVER = SILVER_LOANS_TEMPLATE.format(where="day(snapshot_date) = 1")

STREAM_LEDGER_LANDING_SQL = "SELECT * FROM loan_ledger"

STREAM_SILVER_LOANS_SQL = _MONTH_STARTS_SILVER

STREAM_GOLD_LABELS_SQL = f"""
SELECT loan_id, Customer_ID, CAST(CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS INTEGER) AS label,
       '30dpd_6mob' AS label_def, snapshot_date
FROM ({_MONTH_STARTS_SILVER}) s WHERE mob = 6
"""

STREAM_DEFAULT_ALERTS_SQL = f"""
SELECT loan_id, MIN(snapshot_date) AS first_default_date, MIN(loaded_at) AS alerted_at
FROM ({_MONTH_STARTS_SILVER}) s WHERE dpd >= 30 GROUP BY loan_id
"""

STREAM_CLICKSTREAM_MOMENTS_SQL = SILVER_CLICKSTREAM_SQL

STREAM_PORTFOLIO_WATERMARKED_SQL = """
WITH r AS (SELECT snapshot_date, balance,
                  epoch_us(loaded_at) - CAST(date_diff('day', DATE '1970-01-01', snapshot_date) AS BIGINT) * 86400000000
                    <= 45 * 86400000000 AS on_time
           FROM loan_ledger WHERE day(snapshot_date) = 1)
SELECT snapshot_date, CAST(SUM(CASE WHEN on_time THEN 1 ELSE 0 END) AS BIGINT) AS on_time_rows,
       CAST(SUM(CASE WHEN on_time THEN 0 ELSE 1 END) AS BIGINT) AS late_rows,
       SUM(CASE WHEN on_time THEN balance END) AS on_time_balance
FROM r GROUP BY snapshot_date
"""
