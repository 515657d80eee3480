"""Operators that prepare a document corpus for language model training.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Unless its docstring says
otherwise:

- null text is treated as an empty string, and text is never truncated;
- a null ``doc_id`` is preserved and sorts last;
- rows with the same ``doc_id`` but different text are distinct documents, ordered by a hash of the text;
- rows with the same ``doc_id`` and text are one document, and each row gets that document's result;
- other columns are never read, so their names can't cause collisions;
- empty input produces an empty result with the usual schema.
"""
