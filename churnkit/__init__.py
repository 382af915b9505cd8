"""churnkit: customer-churn classification on Spark.

The package profiles a labelled customer table, derives a 0/1 churn target,
balances the classes, prunes correlated columns, encodes, scales and selects
features, fits and tunes an elastic-net logistic regression, evaluates it,
and scores request feeds in batch or as a stream.  Every step is a DataFrame
operation or a stock ``pyspark.ml`` stage, so the work runs on the cluster and
only model-sized results (vocabularies, ranges, coefficients) reach the driver.
"""

from churnkit.config import ChurnColumns

__all__ = ["ChurnColumns"]
