"""Preparation of text corpora for language-model training.

Each module holds one operator over documents, vectors or conversations:

* ``ngram_join``: near-duplicate documents by word-shingle overlap,
* ``vector_search``: exact top-k inner-product search,
* ``byte_bpe``: byte-level BPE encoding and decoding,
* ``mixing``: mixing sources to target weights,
* ``pii``: personal data and the terms that give it away,
* ``exact_dedup``: exact duplicates against archived snapshots,
* ``toxicity``: toxic documents, obfuscated words included,
* ``token_files``: token-id files with compact document boundaries,
* ``transcripts``: roles of conversation turns and their rendering,
* ``secrets``: secrets in every version of every text.
"""
