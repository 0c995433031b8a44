"""flagwise: learn and serve multi-label intervention recommendations on Spark.

Indicator records (eleven numeric measurements of a learner) are labelled with
four yes/no interventions. The labels are packed into one class number, a
one-vs-one support vector classifier learns the classes, and its predictions
are turned back into the four named flags. Everything row-level runs as
Spark DataFrame work on executors; only model weights, summed gradients and
metrics reach the driver.
"""

__version__ = "0.1.0"
