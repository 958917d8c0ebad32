"""Prepare text corpora for language-model training: filtering, deduplication, privacy, mixing and tokenisation.

Operators take and return DataFrames. Documents have an integer ``doc_id`` and a ``text``; vectors have an integer
``vec_id`` and an ``embedding``. Columns added by an operator replace input columns of the same name, and
no other input column is read or changed.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
