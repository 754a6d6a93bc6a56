"""ratiolab: how much training data does a time-budgeted pipeline search need?

Spark-native jobs for the two halves of a sampling study:

* experiment: validate labelled tables, impute, make stratified folds, draw
  nested samples of every training fold, search pipelines per cell, refit the
  winner on the whole fold and score it;
* analysis: turn run logs and candidate logs into ratio matrices, best ratios,
  budget comparisons and pipeline-operator frequencies.

Every job is a DataFrame plan; see ``ratiolab.plans`` for the runnable jobs
and ``ratiolab.operators`` for the DataFrame-to-DataFrame building blocks.
"""

__version__ = "0.1.0"
