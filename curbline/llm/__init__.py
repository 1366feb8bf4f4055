"""Operators that turn a raw text corpus into training data for a language model.

``exact_dedup``, ``jaccard_join``, ``suffix_dedup``, ``embedding_dedup``
    Find exact duplicates, near duplicates, repeated spans and similar embeddings.
``quality``, ``url_filter``
    Score documents and URLs with models trained on the corpus.
``license_scan``, ``periodic_runs``
    Detect license notices and periodically repeating text.
``whitening``
    Decorrelate embeddings.
``chat``, ``piece_lattice``, ``packing``, ``sharding``
    Format, tokenize, pack and shard the filtered corpus.
``queries``
    Apply each operator to a directory of tables.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so they ship with tasks and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
