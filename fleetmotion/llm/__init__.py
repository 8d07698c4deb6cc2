"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Unless its docstring says otherwise, an operator
returns one row per input row, with the input columns followed by its output columns. An input
column whose name matches an output column (case-insensitively) is replaced; all others pass
through, regardless of name. An empty input produces an empty result with the same output schema.
"""
