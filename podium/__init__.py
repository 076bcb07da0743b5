"""podium: esports prize analytics on Spark DataFrames.

Landed API responses and staged CSV-shaped tables become per-player payouts,
a deduplicated and cleaned star schema, a reconciled clean payout fact, and
reports of market size, reach, concentration and momentum. Every operator is a
``DataFrame -> DataFrame`` function built from ``pyspark.sql.functions``.
"""

__version__ = "0.1.0"
