"""Coinshoal: cryptocurrency ledger analytics on Apache Spark.

Package layers, from lowest to highest:

* ``functions``: column expressions.
* ``sources``: schemas, readers, writers and the year-partitioned store.
* ``operators``: DataFrame transformations.
* ``jobs`` and ``streaming``: entry points that read sources and write targets.
* ``plans``: predefined queries over a directory of ledger tables.
"""

__version__ = "0.2.0"
