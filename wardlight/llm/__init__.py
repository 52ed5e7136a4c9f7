"""Operators for preparing language-model training text: filtering, near-copy and
substring removal, decontamination, tokenizing, searching and labelling.

Every operator takes DataFrames and column names; the ``*_query`` functions apply
them to a folder of Parquet tables.
"""

import sys

from pyspark import cloudpickle

# Tasks carry the code of this package, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
