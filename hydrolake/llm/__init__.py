"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents, pages or vectors:

* ``shards``      uniform shuffle into shards of exact size
* ``quality``     line-first cleaning and document quality rules
* ``urls``        page filtering by learned path templates
* ``packing``     packing of tokenised documents into fixed windows
* ``vectors``     nearest neighbours by projections and kd-trees
* ``passages``    removal of passages repeated across documents
* ``bpe``         byte-level BPE encoding and decoding
* ``toxicity``    toxicity scores from boosted trees
* ``licenses``    license detection by ordered signature rules
* ``near_dups``   near-duplicate groups from bottom-k sketches
* ``vector_codes``     short codes of vectors through memoised grid cells
* ``token_alignment``  links between two tokenizers' tokens
* ``token_counts``     token counts from a cache of text digests

``queries`` applies them to the stored tables. Steps that several jobs read
are written once below ``spark.checkpoint.dir`` (see :mod:`hydrolake.sources.staging`), so a
lost executor costs a re-read, not a recomputation of the whole lineage.
"""
