"""Spark jobs for household exposure cohort studies on insurance claims.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``models``
statistical models, ``sources`` readers and writers, ``plans`` ready-made batch jobs over a folder
of tables, and ``streaming`` the jobs that process incoming claims.
"""

import sys

from pyspark import cloudpickle

from kinrisk.config import Calendar, StudyConfig
from kinrisk.sources.catalog import Catalog

__all__ = ["Calendar", "Catalog", "StudyConfig"]

# Pickle the few functions that run in Python workers by value, so that this package does not need
# to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
