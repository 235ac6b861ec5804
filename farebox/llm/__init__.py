"""Preparation of text corpora for language-model training, as Spark jobs over document tables."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the workers with their code, so only the driver needs it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
