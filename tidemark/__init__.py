"""tidemark: daily market prices and financial news as Spark DataFrame jobs.

The library cleans and merges price and news feeds, derives technical and
sentiment features with direction labels, trains and scores MLlib
classifiers, evaluates their signals walk-forward and monitors models for
degradation and drift. Every operator is a function from DataFrames to
DataFrames; the jobs in :mod:`tidemark.plans` wire them to stored tables.
"""

__version__ = "0.1.0"
