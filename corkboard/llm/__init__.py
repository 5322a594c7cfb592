"""Operators that turn a corpus of documents and embeddings into training data.

Documents are rows with an integer ``doc_id`` and a ``text``; embeddings are rows with an integer
``vec_id`` and an ``embedding`` array. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
