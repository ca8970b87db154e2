"""Text preprocessing for language model training: filtering, deduplication, redaction and tokenization.

Operators take a DataFrame with a ``text`` column, and an integer ``doc_id`` where documents are compared or
labelled. Nothing else in feedlens depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only its dependencies installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
