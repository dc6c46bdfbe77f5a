"""cabline: taxi-trip curation, analysis and fare modelling on Spark.

The package turns a topic of keyed JSON trip messages into Bronze, Silver and
Gold tables, profiles and summarizes them, and trains and compares fare
regressors with Spark MLlib.  Every operator is a DataFrame -> DataFrame
function or a Column builder, so the same logic serves batch and streaming
plans and runs distributed over the whole dataset.
"""

__version__ = "0.1.0"
