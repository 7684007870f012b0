"""Scaling stage and tree ensembles as pyspark.ml estimators."""
