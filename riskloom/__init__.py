"""riskloom: account-abuse risk scoring and evaluation on Spark.

The library turns raw account tables (accounts, profiles, status history,
behaviour and operator logs) into point-in-time feature rows, scores them with
declarative rule sets or a Spark ML logistic model, evaluates the scorers
(threshold sweeps, buckets, calibration, time windows, error analysis) and
runs the operational loop from score logs to a ranked review queue.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans, prunes and pushes down the whole job.
"""

__version__ = "0.1.0"
