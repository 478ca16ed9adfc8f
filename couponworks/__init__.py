"""Coupon redemption reports and prediction on Apache Spark.

Package layers, in dependency order:

- ``functions``: column expressions for log fields.
- ``sources``: readers, writers and stored tables.
- ``operators``: DataFrame transformations for reports and features.
- ``model``: training, evaluation and scoring for the redemption model.
- ``plans`` and ``streaming``: batch and streaming jobs that write results.
- ``queries``: named queries that take a Spark session and a data directory.
- ``cli``: the command-line interface.
"""

__version__ = "0.1.0"
