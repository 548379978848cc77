"""wardline: Spark-native analytics for hospital stays and the events inside them.

Stays are time intervals (admission to discharge); orders, doses and theatre
cases are point events keyed by patient and time.  The library cleans the six
raw extracts, expands stays to stay-days, links events to stays, derives
occupancy, exposure-adjusted rates and rolling series, and compares activity
before and after a cutoff date with grouped summaries and significance tests.

Every operator is a plain function from DataFrames to a DataFrame, so Catalyst
sees one lazy plan per job.  ``wardline.plans`` composes them into the study
jobs; ``wardline.streaming`` keeps the same results up to date as records
arrive.
"""

__all__ = ["constants", "functions", "operators", "plans", "sources", "streaming"]

__version__ = "0.2.0"
