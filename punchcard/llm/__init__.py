"""Preparation of text and vector corpora for training language models.

Each module holds one operator as a function from DataFrames to a DataFrame;
``jobs`` applies them to the tables of a data folder.  Nothing else in the
library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions of this subpackage travel to executors with their code, so a
# cluster needs no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
