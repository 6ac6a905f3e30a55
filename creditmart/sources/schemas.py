"""Declared schemas of the raw sources and of the typed layers.

Raw tables are always read with these schemas, never with inferred ones, so a
source file whose column drifted to another type fails loudly at the scan
instead of silently changing every downstream layer.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FEATURE_COUNT = 20
FEATURE_COLUMNS = [f"fe_{i}" for i in range(1, FEATURE_COUNT + 1)]


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LEDGER_SCHEMA = _schema(
    ("loan_id", StringType()),
    ("Customer_ID", StringType()),
    ("loan_start_date", DateType()),
    ("tenure", IntegerType()),
    ("installment_num", IntegerType()),
    ("loan_amt", DoubleType()),
    ("due_amt", DoubleType()),
    ("paid_amt", DoubleType()),
    ("overdue_amt", DoubleType()),
    ("balance", DoubleType()),
    ("snapshot_date", DateType()),
    ("loaded_at", TimestampType()),
)

LEDGER_AMOUNTS = ["loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance"]

FINANCIALS_SCHEMA = _schema(
    ("Customer_ID", StringType()),
    ("Annual_Income", StringType()),
    ("Monthly_Inhand_Salary", DoubleType()),
    ("Num_Bank_Accounts", IntegerType()),
    ("Num_Credit_Card", IntegerType()),
    ("Interest_Rate", IntegerType()),
    ("Num_of_Loan", StringType()),
    ("Type_of_Loan", StringType()),
    ("Delay_from_due_date", IntegerType()),
    ("Num_of_Delayed_Payment", StringType()),
    ("Changed_Credit_Limit", StringType()),
    ("Num_Credit_Inquiries", DoubleType()),
    ("Credit_Mix", StringType()),
    ("Outstanding_Debt", StringType()),
    ("Credit_Utilization_Ratio", DoubleType()),
    ("Credit_History_Age", StringType()),
    ("Payment_of_Min_Amount", StringType()),
    ("Total_EMI_per_month", DoubleType()),
    ("Amount_invested_monthly", StringType()),
    ("Payment_Behaviour", StringType()),
    ("Monthly_Balance", StringType()),
    ("snapshot_date", DateType()),
)

ATTRIBUTES_SCHEMA = _schema(
    ("Customer_ID", StringType()),
    ("Name", StringType()),
    ("Age", StringType()),
    ("SSN", StringType()),
    ("Occupation", StringType()),
    ("snapshot_date", DateType()),
)

CLICKSTREAM_SCHEMA = _schema(
    ("Customer_ID", StringType()),
    ("snapshot_date", DateType()),
    *[(c, IntegerType()) for c in FEATURE_COLUMNS],
    ("loaded_at", TimestampType()),
)

PRODUCTS_SCHEMA = _schema(
    ("loan_id", StringType()),
    ("product", StringType()),
    ("channel", StringType()),
    ("loaded_at", TimestampType()),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "loan_ledger": LEDGER_SCHEMA,
    "financials": FINANCIALS_SCHEMA,
    "attributes": ATTRIBUTES_SCHEMA,
    "clickstream": CLICKSTREAM_SCHEMA,
    "loan_products": PRODUCTS_SCHEMA,
}

# Silver loans: amounts narrowed to 32-bit floats, four delinquency columns added.
SILVER_LOAN_TYPES = {
    "loan_id": StringType(),
    "Customer_ID": StringType(),
    "loan_start_date": DateType(),
    "tenure": IntegerType(),
    "installment_num": IntegerType(),
    "loan_amt": FloatType(),
    "due_amt": FloatType(),
    "paid_amt": FloatType(),
    "overdue_amt": FloatType(),
    "balance": FloatType(),
    "snapshot_date": DateType(),
}

LABEL_COLUMNS = ["loan_id", "Customer_ID", "label", "label_def", "snapshot_date"]

PREDICTION_COLUMNS = ["Customer_ID", "snapshot_date", "model_name", "model_predictions"]
