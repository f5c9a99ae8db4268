"""shelfrank: product search and relevance evaluation as Spark jobs.

The library takes DataFrames of products, queries and graded judgments and
returns DataFrames: prepared catalogs, lexical and vector indexes, ranked hits
for whole batches of queries, fused rankings, facets and evaluation tables.
Every operator is a DataFrame-in, DataFrame-out function; the job layer in
``shelfrank.jobs`` wires them to parquet tables in a folder.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
