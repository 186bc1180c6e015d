"""tidemark: market time-series analytics on Spark.

Clean vendor price bars, align them with macro and search-interest series,
compute indicators and risk measures, detect regimes and breaks, fit
forecasters, allocate portfolios and turn strategy weights into
cost-adjusted performance reports.  Every capability is a function from
DataFrames to DataFrames, keyed by symbol, portfolio or run, so one job
covers many series and many parameter sets at once.
"""

__version__ = "0.1.0"
