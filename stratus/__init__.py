"""stratus: clean, check and analyse hourly weather observations with Spark.

Every public function either builds a lazy DataFrame from DataFrames
(``operators``, ``functions``), reads or writes files (``sources``), runs a
whole job over a folder of tables (``plans``) or runs a Structured Streaming
job (``streaming``).
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
