"""bookpulse: order-book health analytics for exchange markets on Spark.

From captured order-book and trade-tape panels, trade feeds, roster files
and legacy logs, it computes liquidity metrics, applies health rules, tracks
per-market state and builds status logs, summaries and digests.
"""

from bookpulse.config import DEFAULT, HealthConfig

__all__ = ["DEFAULT", "HealthConfig"]
