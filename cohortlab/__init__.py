"""cohortlab: cohort analytics and outcome prediction over event logs, on Spark.

From a table of dated, coded events and a table of outcomes, cohortlab
profiles cohorts, aligns each history to an index date, builds scaled sparse
features from an observation window, reads and writes SVMLight text, trains
logistic regression models and bagged ensembles across a cluster, updates
them from a stream, and evaluates them with ROC curves and AUC. Every step is
a function from DataFrames to DataFrames.
"""

__version__ = "0.1.0"
