"""Operations on text corpora for language-model training data.

- ``quality_rules``    learned decision lists over text statistics
- ``line_dedup``       removal of repeated three-line windows
- ``jaccard_join``     near-duplicate documents by a chosen-path join on word shingles
- ``passage_dedup``    repeated passages inside documents, by banded MinHash of content-cut paragraphs
- ``decontamination``  benchmark items inside documents, by q-gram filtering and banded alignment
- ``disclosure``       personal data and the terms that give protected people away
- ``language_id``      a byte convolutional network for language identification
- ``token_counts``     token counts by broadcast and worker-side tables
- ``bpe_codec``        byte-level BPE encoding and decoding from rank files
- ``token_shards``     token ids stored as one wavelet matrix per shard
- ``hard_negatives``   rows of another label that score just below a true match
- ``vector_codes``     vectors as short codes over learned codebooks, by metric trees
- ``toxicity``         a linear classifier over character n-grams

Each module has an operator on DataFrames, and a runner that takes ``(spark, data_dir)`` and reads
``<data_dir>/documents.parquet``.  Functions that run in Python workers are shipped by value, so
executors need only the third-party libraries.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
