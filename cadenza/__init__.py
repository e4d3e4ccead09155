"""cadenza: batch analytics over a music catalog, listening history and audio features on Apache Spark.

Every operator is a plain function from DataFrames to a DataFrame (or a fitted model), so Catalyst sees
one declarative plan and can prune columns, push filters into the Parquet scan and pick join strategies.

Layout:
    sources    readers, writers and file layouts (Parquet, CSV, JSON lines, text, bucketed tables)
    functions  column expressions shared by operators (tokenising, hashing, vector maths)
    operators  the relational, text, matrix, sampling, ML, recommendation and neighbour-search operators
    plans      end-to-end jobs: read the named tables from a data folder, run operators, write results
    streaming  incremental jobs on Structured Streaming
"""

__version__ = "0.1.0"
