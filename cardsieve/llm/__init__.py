"""Text corpus preprocessing for language-model training: filtering, deduplication and encoding.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``.
See :mod:`cardsieve.llm.corpus` for how they handle null ids, duplicate rows and extra columns.
"""

import sys

from pyspark import cloudpickle

# Pickle the package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
