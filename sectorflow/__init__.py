"""sectorflow: sector rotation analytics on Spark.

Ranks market sectors from price histories: trailing returns per fund,
sector aggregates, cross-sector z-scores and ranks, technical indicators,
multi-factor scores, table-based backtests and a streaming refresh, all
expressed as lazy DataFrame transformations.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
