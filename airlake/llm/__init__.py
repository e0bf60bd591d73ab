"""Training-data operators: from web archives and raw documents to packed token sequences.

Every operator takes DataFrames and returns DataFrames. They share these rules:

* A document is its ``doc_id`` together with its text. Rows that repeat both are one document
  and get the same result; a null text counts as an empty one.
* Only the columns that an operator names are read. Other columns may have any name and type.
* Nothing is sampled, cut off or capped unless a parameter says so.
"""
