"""Text corpus preprocessing for language-model training.

Each operator takes DataFrames and has its own module; ``queries`` applies them to the tables in a
data directory. All operators follow these conventions; see their docstrings for details:

* Null text is treated as an empty string, and input text is never truncated.
* Rows with a null id cannot be referenced and are dropped.
* Only the documented input columns are read. Extra columns are ignored regardless of name, and are
  passed through unchanged by functions that filter or repeat rows.
* Empty input produces an empty result with the usual schema.
"""
