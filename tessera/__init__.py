"""tessera: batch analytics on Spark DataFrames.

Five kinds of work, each a set of DataFrame jobs:

* record linkage: profile compared record pairs and judge score cutoffs,
* recommendation: implicit-feedback factor models with per-user AUC,
* classification: decision trees and forests with grid search,
* clustering: k-means with a sweep over k,
* citation topics: major topics cut from XML citation files.

``sources`` turn raw tables into typed DataFrames, ``operators`` hold the
reusable transformations, ``functions`` the column expressions they share,
``plans`` the end-to-end jobs over a folder of tables, and ``streaming`` the
incremental versions of the ingest and counting jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The few Python functions that run inside tasks (Arrow-batched UDFs) are
# shipped with their code, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
