"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer `doc_id` and a string `text`, and follow these rules:

- Null text is treated as empty, and text of any length is processed without truncation.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result. Operators that add columns preserve the existing ones,
  overwriting any with the same name.
- Row-wise operators process every row, including duplicates and rows with a null id. Operators
  that compare documents require ids: they drop rows with a null id and deduplicate by id.
"""
