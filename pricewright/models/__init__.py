"""Statistical models of demand, customers and prices that go beyond the banded estimate."""

from pyspark import cloudpickle

import pricewright

# Some models run NumPy code inside tasks. Pickle it by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(pricewright)
