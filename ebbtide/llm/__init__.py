"""Text corpus preprocessing for language model training.

=====================  ===================================================================
``html_extraction``    Main content extraction from web pages using per-host templates
``quality``            Quality filters with adaptive thresholds per language and source
``language_id``        Language identification with a byte-level convolutional network
``lm_scoring``         Text likelihood scoring with a context-mixing model
``exact_dedup``        Exact deduplication by exchanging compressed fingerprints
``jaccard_join``       Exact Jaccard similarity join on word shingles
``byte_bpe``           Byte-level BPE encoding, decoding and incremental re-encoding
``token_files``        Bit-packed token ID files with random access
``packing``            Sequence packing that respects document boundaries
``chat_format``        Round-trip serialization of conversations to text
=====================  ===================================================================

``queries`` runs each of these on a directory of tables. The remaining modules are helpers.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need the package installed. Task code must therefore
# not depend on ``ebbtide`` outside this subpackage, and must import names, not sibling modules.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
