"""procurelake: incremental procurement loads and gold views on Spark.

The library moves three procurement domains (purchase orders, goods
receipts, stock issues) through three stages:

* extraction: the rows changed after a (change stamp, id) cursor are
  exported page by page to CSV landing files, and each batch is
  recorded in a cursor ledger;
* transform: unseen landing files are parsed, reduced to the newest
  version of each id within the run and appended to a silver Parquet
  table partitioned by year and month of the change stamp;
* gold: supplier, department, item and cost master lists plus an
  order-to-receipt reconciliation, as DataFrames and as SQL views.

Everything is expressed with the DataFrame API so that Catalyst plans it
and executors do the work; only cursors and counts reach the driver.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
