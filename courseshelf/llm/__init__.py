"""Operators that prepare a text corpus for language model training. The rest of the library does not depend on them.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text``, or of web pages with ``page_id``,
``url`` and ``html``. All columns are nullable, and null text is treated as empty. Other columns pass through
unchanged unless an operator adds a column of the same name. Empty input produces empty output.
"""
