"""Feature preparation, model search, stacking, evaluation and model persistence, built on Spark ML."""
