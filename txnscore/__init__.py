"""txnscore: behavioural credit scoring as Spark DataFrame and Structured Streaming jobs.

The package turns raw payment transactions into per-customer features, derives a proxy
risk label by clustering recency / frequency / monetary value, trains and evaluates
classifiers, converts probabilities into credit scores and loan offers, explains
scores with Shapley attributions and profiles the data and the portfolio.

Layout:
  sources    reading the raw tables with declared schemas, writing results
  functions  column expressions (parsing, scoring, statistics, exact quantiles)
  operators  DataFrame -> DataFrame jobs, one per analytical operation
  plans      end-to-end jobs that read tables from a folder and write their outputs
  streaming  Structured Streaming versions of the online jobs
"""

__version__ = "0.1.0"
