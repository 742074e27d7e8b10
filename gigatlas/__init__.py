"""Gigatlas: cleaning, market analytics, forecasting and search for scraped job postings."""

import sys

from pyspark import cloudpickle

from gigatlas.settings import Settings

__all__ = ["Settings"]
__version__ = "0.1.0"

# Pickle executor-side helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
