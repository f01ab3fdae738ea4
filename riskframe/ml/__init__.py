"""Feature preparation, classifiers, cross-validation, voting and explanations, built on Spark MLlib."""
