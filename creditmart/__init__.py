"""creditmart: a consumer-lending data mart on Spark.

The package turns a monthly loan-servicing ledger and three messy customer
sources into bronze, silver and gold tables; derives days past due and default
labels; builds and profiles customer features; and trains, evaluates, stores
and batch-scores default models. All data work runs as Spark DataFrame / MLlib
plans; only counts, statistics and model parameters reach the Spark driver.

Layout:

* ``sources``   declared schemas, table reads, month-partitioned stores
* ``functions`` column expressions (delinquency arithmetic, text parsing)
* ``operators`` DataFrame -> DataFrame steps (cleaning, labels, profiling, ...)
* ``models``    splits, scaler, metrics, boosted trees and the model bank
* ``plans``     end-to-end jobs that read the raw tables and write the stores
* ``streaming`` Structured Streaming versions of the ingest and label jobs
"""

__version__ = "0.1.0"
