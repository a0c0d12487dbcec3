"""Operators that prepare a text corpus for training language models.

Each takes *documents*: a DataFrame with an integer ``doc_id`` and a string ``text``. All follow these conventions:

* null text is treated as empty, and text is processed in full regardless of length;
* ids may be null or duplicated, and each operator documents how it handles ties and duplicate rows;
* empty input produces an empty result with the usual schema;
* added columns overwrite existing columns of the same name. All other columns pass through, regardless of name.
"""
