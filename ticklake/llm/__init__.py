"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

All operators follow these conventions unless their docstring says otherwise:

- Null text is treated as an empty string, and text is never truncated.
- An empty input DataFrame produces an empty result with the usual schema.
- Operators that add columns return one row per input row, including duplicates. Existing columns are preserved,
  except that those with the same name as an added column are overwritten.
"""
