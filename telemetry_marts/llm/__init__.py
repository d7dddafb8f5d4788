"""Corpus preparation for language-model training: filter, deduplicate, mix, pack and store.

A *document* is a row with an integer ``doc_id`` and a ``text``; some operators also read its
``lang`` and ``source``. Unless an operator documents otherwise:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- A null language or source is treated as a separate group.
- IDs may be null or duplicated. Each row is counted and reported as a separate document.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result. An operator that adds columns to its input overwrites
  existing columns of the same name and passes all others through.

Nothing else in the library imports this package.
"""
