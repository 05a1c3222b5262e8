"""Prepare large text corpora for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Annotation operators return all
input columns plus their output columns, overwriting any input column with the same name. Nothing
else in panelcast depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
