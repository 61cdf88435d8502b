"""Turn a crawled corpus into training data for language models.

Cleaning
    :mod:`~cupel.llm.quality` strips boilerplate lines and filters out low-quality documents,
    :mod:`~cupel.llm.languages` detects their language, and :mod:`~cupel.llm.likelihood` scores
    their fluency.
Deduplication
    :mod:`~cupel.llm.jaccard` groups near-duplicates, :mod:`~cupel.llm.phrases` removes repeated
    passages, :mod:`~cupel.llm.lines` removes near-duplicate lines, and
    :mod:`~cupel.llm.contamination` detects benchmark contamination.
Output preparation
    :mod:`~cupel.llm.mixing` resamples sources to target weights, :mod:`~cupel.llm.sharding` builds
    equal-sized shards, and :mod:`~cupel.llm.packing` packs token ids into sequences.

:mod:`~cupel.llm.documents` defines their shared input and output contract, and
:mod:`~cupel.llm.jobs` applies each to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
