"""restock: suggested orders for a distributor's customers, computed with Spark.

The library turns a raw sales-history feed into ranked order suggestions for every
customer. All work is expressed as DataFrame transformations so that Spark can
partition, shuffle and optimise it:

* ``restock.sources``   read the sales feed (Parquet, CSV, JDBC) and the register tables.
* ``restock.functions`` column expressions shared by the jobs (day arithmetic, parsing).
* ``restock.operators`` DataFrame -> DataFrame building blocks: cleaning, features,
  profiles, segments, neighbours, association rules, quantity model, ranking, stores.
* ``restock.plans``     named jobs that read the tables of a data folder and return a
  DataFrame: one function per published result, plus the training and scoring jobs.
* ``restock.streaming`` incremental ingestion of the sales feed and state tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
