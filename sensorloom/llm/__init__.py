"""Text preprocessing for language-model training: filtering, deduplication, scoring, tokenisation.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless its docstring
says otherwise, an operator handles edge cases as follows:

* It returns one row per input row, so empty input produces empty output.
* Null text is treated as an empty string. Text of any length is processed without truncation.
* ``doc_id`` is only a label and may be null or duplicated. Identical rows get identical results.
* Other columns never affect the result. A column with the same name as an output is overwritten.
"""
