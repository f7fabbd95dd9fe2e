"""sunset: retention analytics and safe purges for large relational datasets on Spark.

The library decides which rows have outlived their retention period, checks the
ID cutoffs that stand in for dates, traces what depends on the expiring rows,
and carries out purges as plans of keys that are archived, applied to new
copies of the tables, verified and logged.

Layout
------
``functions``   column expressions shared by every operator (dates, names, shares)
``sources``     reading tables, the column catalog, the declared links, ingest
``operators``   DataFrame -> DataFrame building blocks (eligibility, cutoffs,
                relationships, profiling, backup reconciliation, progress)
``plans``       purge plans and the jobs that apply them (archive, survivors,
                deletion log, resume, verification)
``streaming``   Structured Streaming jobs
``billing``     the utility-billing preset: table names, links, policies and
                one ready-made report or job per question a data team asks
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "billing"]
