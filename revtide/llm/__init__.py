"""Operators that turn raw web pages and documents into training data for language models.

All operators handle edge cases consistently:

- Null text is treated as an empty string, and long texts are never truncated.
- Operators that add columns preserve all rows, including duplicates, and all other columns. An
  input column with the same name as an added column is overwritten.
- Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
