"""tillroll: retail invoice analytics on Spark.

Cleans raw invoice lines, builds a star-schema warehouse, answers revenue
questions, derives recency / frequency / monetary (RFM) features, segments
customers, predicts future spend and mines cross-sell rules. Every operator is
a ``DataFrame -> DataFrame`` function (or an MLlib stage) so that Catalyst plans
the work and it scales with the cluster.
"""

__version__ = "0.1.0"
