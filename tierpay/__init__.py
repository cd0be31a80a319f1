"""tierpay: quarterly incentive-compensation analytics on Apache Spark.

Raw CRM deals, time entries and client surveys are normalised into typed
tables; tiered bonus rules turn those tables into one payout row per eligible
consultant and period; audits, reports and advisor analytics read both.
Every job is a DataFrame plan covering all consultants and periods at once.
"""

__version__ = "0.1.0"
