"""Credit-risk datamart on Spark.

Monthly loan, customer, financial and clickstream snapshots are refined from
raw sources into bronze, silver and gold stores (a default-label store and a
feature store), and the feature store is profiled with distributed
statistics.  Every function takes and returns Spark DataFrames or Columns;
only :mod:`creditmart.sources` and :mod:`creditmart.plans` touch storage.
"""

__version__ = "0.1.0"
