"""orderstar: order-feed analytics on Spark.

Loads JSON order messages into a star schema (customer, product, calendar and
order-fact tables), sets bad messages aside, keeps dimension history, audits
keys and reports on sales.  Everything is expressed with DataFrames,
Spark SQL functions and Structured Streaming so that Catalyst plans the work
and it scales out with the cluster.

Sub-packages:

* ``functions``  column expressions (message decoding, money, calendar parts)
* ``operators``  DataFrame -> DataFrame building blocks (decode, upsert,
  history, as-of joins, audits)
* ``plans``      the reports and batch load jobs composed from operators
* ``sources``    table readers, the star warehouse layout and order topics
* ``streaming``  the micro-batch star loader and streaming jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
