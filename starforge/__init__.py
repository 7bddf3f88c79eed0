"""starforge: a Spark-native commercial analytics engine for a distributor's star schema.

The package turns raw sales, customer, staff, fleet and stock tables into conformed
dimensions and facts, and reports on them, with DataFrame operators that Catalyst can
optimise end to end.

Layout:
    sources    reading and writing tables, declared input schemas, validated ingest
    functions  column expressions (hash draws, dates, text rules, money, distances)
    operators  reusable DataFrame -> DataFrame steps (dedup, keys, allocation, checks)
    plans      the jobs: dimension builders, sales facts and reports; each has a
               ``run_*`` entry point taking ``(spark, root)``
    streaming  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
