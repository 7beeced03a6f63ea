"""seastate: Spark-native analytics for gridded wind and sea-state data.

The package turns time x latitude x longitude grids into DataFrames, derives
wind, wave and position features, builds per-cell training climatologies,
splits and samples the rows, trains and applies a small per-feature neural
regressor across a cluster, and reports attributions and errors by grid cell
and sea regime as tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run in executor tasks travel with their code, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
