"""scorewise: credit-report analytics on Spark.

Reads account documents and credit-report histories landed as JSON trees
(or stored as Parquet copies of what the JSON reader gives), picks each
account's latest report from the file layout, and computes score averages,
score histograms, employment and bank breakdowns, bank-total enrichment and
data-quality reports, in batch, incrementally or as Structured Streaming
jobs. Everything is expressed with DataFrames and Spark's built-in functions.
"""

__version__ = "0.1.0"
