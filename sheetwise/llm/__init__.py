"""Preparing text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames, and a job of
``(spark, data_dir)`` that applies it to a whole table:

* ``quality`` - document rules with host-level verdicts.
* ``near_duplicates`` - whole-document near copies by min-max hashing.
* ``paragraphs`` - passages repeated across documents, by paragraph MinHash banding.
* ``repeated_bytes`` - exact repeated byte strings, by suffix arrays.
* ``decontaminate`` - documents that leak benchmark items, by latent semantic retrieval.
* ``url_rules`` - allow and block rules for URLs, by a sorted sweep.
* ``chat_format`` - reversible chat templates with loss spans.
* ``packing`` - best-fit packing of token sequences.
* ``sharding`` - weighted rendezvous shards.
* ``token_files`` - compressed token-id files.
* ``vector_search`` - exact nearest vectors by inner product, over quantised cells.
* ``filter_audit`` - what each document filter removes, in every order of the filters.
* ``conversation_repair`` - faults of conversations and the cheapest edits that mend them.

``text`` and ``tokens`` hold the small per-row helpers they share.
"""
