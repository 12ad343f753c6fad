"""Prepare text corpora for language-model training.

A document table has an integer ``doc_id`` column and a ``text`` column. Unless an operator
documents otherwise:

- null text is treated as empty, and an empty input produces an empty result;
- documents are loaded in full, so task memory scales with the longest document;
- other columns pass through, and an output column replaces an input column of the same name.

Nothing else in the library depends on this package.
"""
