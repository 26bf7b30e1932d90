"""Operators that prepare text corpora for language-model training.

Each module holds one operator, its thin job over a folder of tables, and nothing else in the
library imports them:

* ``packing``          - documents into fixed-length training sequences
* ``url_lists``        - captures against dated URL lists
* ``embedding_dedup``  - near-duplicate embedding vectors
* ``language``         - language identification by compression
* ``passage_dedup``    - passages repeated across documents
* ``byte_pair``        - byte-level BPE encoding and decoding
* ``syncmers``         - document fingerprints
* ``licenses``         - licence texts inside documents
* ``language_model``   - log-probabilities under a log-bilinear model
* ``simhash``          - near-duplicate documents by SimHash
* ``fertility``        - quality rules from how a vocabulary splits texts
* ``alignment``        - which tokens of two vocabularies stand for one another
* ``ball_tree``        - exact ranked search for terms

``graphs`` holds the connected components that the near-duplicate operators share, ``byte_level`` an encoder
for packing and alignment, ``batches`` how tasks read in small parts.
"""
