"""Preparing large text corpora for language-model training.

Each module holds one operator on DataFrames and the thin job that applies it to the
``documents`` table (or ``embeddings``, ``pages``):

* ``toxicity``         - boosted trees that score how toxic a text is.
* ``exact_dedup``      - equal texts found through compressed fingerprint exchange.
* ``simhash_dedup``    - near copies by fingerprints that differ in few bits.
* ``substring_dedup``  - passages that repeat across documents.
* ``secret_scan``      - leaked credentials, found and masked.
* ``bpe``              - byte-pair encoding and decoding.
* ``token_files``      - token ids in seekable compressed files.
* ``packing``          - documents packed into sequences of fixed length.
* ``language_model``   - back-off n-gram scores.
* ``vector_search``    - approximate nearest neighbours.
* ``merkle_manifest``  - a tree of digests that shows which rows changed.
* ``conversation_repair`` - the cheapest edits that mend a conversation.
* ``web_archive``      - web pages in indexed WARC files.

``arrow_text`` and ``components`` hold what several of them share.
"""
