"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, they treat null text as empty, process texts of any length without truncation,
return an empty result for empty input, and pass other columns through. An input column with the
same name as an output column is overwritten.
"""
