"""Sales-mart analytics on Spark.

Builds the daily device-sales mart from the raw activation fact, keeps it
fresh (full rebuild, two-month refresh, backfill, compaction, streaming
upkeep), checks it, and answers report questions over it as lazy
DataFrames.  Rule sets (device rules, HQ prefixes, thresholds) are data or
parameters, never hard-coded into the operators.
"""

__version__ = "0.1.0"
