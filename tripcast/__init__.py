"""tripcast: trip-duration analytics on Spark.

Loads and validates raw taxi-trip files, derives calendar and duration
features, splits trips reproducibly into train and holdout sides, profiles
whole tables, selects features by least squares, trains and saves ridge
pipelines that predict trip duration, and compares models by error metrics
and Welch's t-test.  Every job is a DataFrame / ``pyspark.ml`` plan, so the
heavy work runs on the cluster and only result-sized rows reach the driver.
"""

__all__ = ["session", "schemas"]
