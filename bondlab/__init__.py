"""bondlab: high-yield bond index construction and analytics on Spark.

The library turns tables of bonds, quotes, agency ratings and market
holidays into a screened universe, a dense price history, capped issuer
weights, a chained monthly-rebalanced total-return index, model portfolios
and their reports.  Everything is a lazy DataFrame plan:

* ``bondlab.sources``   declared-schema readers and table writers
* ``bondlab.functions`` Column builders (30/360, rating cleaning, null rules)
* ``bondlab.operators`` DataFrame -> DataFrame building blocks
* ``bondlab.plans``     end-to-end jobs, each ``job(spark, root, **params)``
* ``bondlab.streaming`` streaming upsert of quote loads
"""

__version__ = "0.1.0"
