"""govlens: data-governance analytics on Apache Spark.

Every operator is a plain function from DataFrames to DataFrames, built from
Spark's own relational operators so Catalyst and AQE plan the work.  Inputs are
catalog metadata (tables and columns), a lineage log, an audit target list, a
policy vocabulary and, for value checks, identifier rows and their copies.
"""

__version__ = "0.1.0"
