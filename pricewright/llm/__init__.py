"""Text corpus preparation for language-model training: scoring, filtering, deduplication and packing.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column. It reads only the columns
it references explicitly, so extra columns never affect the result, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
