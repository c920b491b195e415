"""Clickstream analytics on Apache Spark.

The library turns an online shop's raw tracking data into metrics:

* live event tables are cleaned and rolled up into hourly KPIs (revenue,
  buyers, purchases, visitors, conversion rate, average order value), with a
  commit log so that a rollup can be rerun or replayed without double counting;
* click messages are decoded from JSON and aggregated per event-time window,
  in batch and as Structured Streaming queries;
* tab-separated visit logs become a versioned per-user visit history;
* audience profiles feed a model that predicts a visitor's gender and age band
  from the domains they visit.

Everything is expressed with DataFrame operations so that Catalyst can push
filters into the Parquet scans and plan the shuffles.
"""

__version__ = "0.1.0"
