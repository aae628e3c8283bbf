"""topicflow: train, evaluate and apply topic classifiers for text with Spark.

The library turns labelled text (folders of news lines, tables of short posts)
into balanced, repeatable training sets, builds word-token, hashed-count and
TF-IDF features, fits naive Bayes, trees, logistic regression and linear SVMs,
reports per-class metrics as DataFrames, and classifies JSON message streams
with Structured Streaming.

Every function takes and returns DataFrames (or stock ``pyspark.ml`` stages);
paths, class lists, widths, caps and seeds are arguments.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
