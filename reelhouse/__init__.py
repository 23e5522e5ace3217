"""reelhouse: a Spark-native warehouse for film and TV catalogues.

The library validates landed catalogue data against a title contract, cleans
and de-duplicates it, unpacks multi-valued columns, back-fills missing
countries through directors, builds a star schema with hashed surrogate keys
and derives analyses and data-quality reports from it.  Every step is a
``DataFrame -> DataFrame`` function built from Spark's own operators, so the
same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
