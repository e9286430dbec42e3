"""strata: layered (bronze, silver, gold) retail ETL on Apache Spark.

The package turns raw landing files into a reporting-ready star schema:

* ``strata.sources``   landing readers, lineage columns, lookups and table storage
* ``strata.functions`` column-level repairs of dirty text, dates and money
* ``strata.operators`` DataFrame operators: dedupe, merges, enrichment, profiling
* ``strata.plans``     the retail layers, reports and runnable jobs
* ``strata.streaming`` Structured Streaming versions of the landing loads

Everything is expressed with DataFrame / SQL operators so that Catalyst plans
and Tungsten executes the work; no Python UDF runs in any hot path.
"""

__version__ = "0.1.0"
