"""Operators that prepare a text corpus for language-model training. Nothing else in the library depends on them.

Unless documented otherwise, all operators handle edge cases the same way:

* Only the documented columns are read. Others are ignored, regardless of their names. If an operator takes a
  ``keep`` argument, those input columns come first in the output, unless an output column replaces them.
* Null text is treated as an empty string, and text is never truncated.
* Each input row produces one output row, including duplicates. Duplicate rows are counted as one document.
* Null IDs sort last. Rows with the same ID but different text are evaluated independently.
* Empty input produces empty output with the usual schema.
"""
