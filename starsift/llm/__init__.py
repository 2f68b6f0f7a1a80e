"""Operators that prepare text for training language models. Nothing else in the library depends on them.

Document operators read the columns ``doc_id`` and ``text``; mixing and packing also read ``source``. Unless documented
otherwise:

* each row is a separate document, even if its id is null or duplicated;
* null text is treated as empty, and text is never truncated;
* empty input produces an empty result with the same output schema;
* extra columns, regardless of name, are ignored by reporting operators and passed through unchanged by operators that
  filter or rewrite documents.
"""
