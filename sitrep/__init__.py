"""sitrep: situation-report analytics on Spark.

Turns irregular daily submissions from many reporting jurisdictions into consistent
report tables: it repairs and imputes counts, fills reporting gaps, accumulates
running totals, summarises by seven-day and Sunday-to-Saturday periods with national
total rows, derives positivity, per-capita and week-over-week metrics, and pivots and
formats the results for publication. Everything is expressed with the DataFrame API.
"""

__version__ = "0.1.0"
