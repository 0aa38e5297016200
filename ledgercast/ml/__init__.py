"""Model training, scoring and evaluation on Spark ML and Spark SQL."""
