"""Corpus preprocessing for language model training.

A documents DataFrame needs an integer ``doc_id`` and a ``text`` column, plus ``source`` for
mixing. Operators read no other columns, so additional columns may have any name.

- Scoring: ``language_model``, ``quality`` and ``token_counts``.
- Scanning: ``decontamination``, ``licenses`` and ``secrets``.
- Similarity: ``near_duplicates`` and ``neighbours``.
- Output: ``mixing`` and ``token_files``.
- ``queries``: runs each operator against the tables in a data directory.

The rest of the library doesn't depend on this package.
"""
