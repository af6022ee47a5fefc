"""Find the terms that best discriminate between categories of a large text corpus, using Spark."""

import sys

from pyspark import cloudpickle

from termsieve.operators.corpus import Corpus
from termsieve.operators.counting import Counts, count_terms
from termsieve.operators.dictionary import Dictionary
from termsieve.operators.selection import select_terms
from termsieve.operators.stopwords import Stopwords
from termsieve.plans.stages import run_term_selection
from termsieve.session import build_session

# Pickle the few Python functions that run inside tasks by value, so executors need only NumPy,
# pandas and PyArrow installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "Corpus",
    "Counts",
    "Dictionary",
    "Stopwords",
    "build_session",
    "count_terms",
    "run_term_selection",
    "select_terms",
]
