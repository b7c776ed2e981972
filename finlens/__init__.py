"""finlens: financial analytics on Spark.

Statement ratios and peer rankings, scorecards and stress scenarios, credit
risk and loan amortisation, payment forensics, budget variance, market
indicators, portfolio analytics, ESG scores and warehouse data-quality checks,
computed for every company, loan or ledger entry at once as lazy DataFrame
plans built from built-in Spark functions.

Layout:

- ``finlens.sources``    declared feed schemas, readers and the raw-feed ingest job
- ``finlens.functions``  shared column expressions (rounding, safe ratios, bands, calendar)
- ``finlens.operators``  DataFrame -> DataFrame analytics, one module per subject
- ``finlens.plans``      runnable jobs: read a warehouse folder, run operators, write outputs
- ``finlens.streaming``  Structured Streaming ingest of prices and journal entries
"""

__version__ = "0.1.0"
