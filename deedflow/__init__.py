"""deedflow: incremental warehousing of property transactions on Spark.

Landed export rows are validated and upserted into a JSON staging table with
load lineage; a typed fact and three dimensions are refreshed from it with
keyed merges and a high-water mark; market marts, a price model and audit
reports read the warehouse.  Every job is a Spark DataFrame plan.
"""

__version__ = "0.1.0"
