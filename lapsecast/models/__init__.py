"""Classifiers: model grid definition, training on Spark, scoring and persistence."""
