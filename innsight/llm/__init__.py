"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function from DataFrame to DataFrame;
``jobs`` applies them, with production parameters, to a folder of tables.
Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Tasks get this package's code with the function they run, so that Python
# workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules["innsight"])
