"""Text preprocessing for language models: filtering, deduplication, scoring and token files.

=====================  ===============================================================================
``quality``            Rule-based quality metrics and an isolation forest to reject anomalous documents
``url_filter``         URL allowlist and blocklist rules, indexed by their rarest token
``line_dedup``         Fuzzy line deduplication by word-level edit distance
``near_dedup``         Near-duplicate clustering with one-permutation MinHash
``decontamination``    Benchmark contamination detection with SimHash over item-sized windows
``language_model``     Log-probability scoring with an n-gram backoff automaton
``chat``               Formatting conversations as training text with a loss mask
``byte_bpe``           Byte-level BPE encoding and decoding
``token_files``        Flat token files and their document lengths
``token_archive``      Entropy-coded token files that support parallel decoding
``plans``              Pipelines that run each of these over a directory of tables
=====================  ===============================================================================

Nothing else in the library depends on this package. Functions that run inside tasks are pickled by
value, so the package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
