"""Preparing text corpora for language-model training.

Each module holds one operator with its own general interface: it takes a
DataFrame and the names of its columns and returns a DataFrame.  ``jobs``
applies them to a folder of tables.  Nothing outside this package imports it.

  exact_dedup    one row of each group of equal texts stays
  near_dedup     near-duplicate documents by MinHash and an LSH forest
  components     connected components of a graph held as an edge table
  toxicity       subword embeddings averaged into a linear softmax
  packing        token ids packed into full training windows
  piece_codec    byte-pair encoding and decoding with a SentencePiece model
  lattice_lm     document probability over all subword segmentations
  chat_format    conversations rendered as one marked text each
  url_filter     block and allow rules, carried over redirects and aliases
  fingerprints   consistent weighted sampling of a document's words
  html_extract   main text of web pages from a model over the element tree
  turn_repair    conversations made well-formed with the fewest edits
  cross_align    tokens of two tokenizers aligned over the same texts
  fertility      junk texts found by how a tokenizer's vocabulary takes them
"""

import sys

from pyspark import cloudpickle

# Functions travel to the executors with their code, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
