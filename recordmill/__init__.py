"""recordmill: consolidate messy contact files and meter access to them, on Spark.

The library is a set of functions from DataFrames (or table folders) to
DataFrames:

* ``sources``   read landing files (CSV, JSON Lines, JSON documents, XML, SQL
  dumps, workbooks) from a table of raw lines, decode and triage them;
* ``functions`` column expressions shared by every job (text cleaning, field
  names, identity keys, LIKE patterns, pricing);
* ``operators`` record-level building blocks (aliases, keys, deduplication,
  search, ledgers, graph components, running sums);
* ``sinks``     writers for the master table and external warehouses;
* ``plans``     end-to-end jobs (consolidation, loads, metering, reports);
* ``streaming`` Structured Streaming versions of the continuous jobs.
"""

__version__ = "0.1.0"
