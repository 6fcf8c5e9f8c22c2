"""Preparing text corpora for language-model training.

Each module is one operator on DataFrames, independent of the rest of the
library apart from its helpers for shared storage:

* ``simhash``    near-duplicate documents by 64-bit fingerprints
* ``html_text``  main text of web pages
* ``sharding``   consistent hashing with bounded loads
* ``packing``    token sequences of fixed length with little padding
* ``language``   language identification
* ``topk``       exact nearest vectors by inner product
* ``mixing``     mixing sources to target weights
* ``quality``    quality rules with thresholds per language and source
* ``warc``       compressed web archives, written and read
* ``toxicity``   convolutional text classifier

``jobs`` applies them to the tables of a data folder.
"""
