"""Operators that prepare text for training language models.

They take a DataFrame with a ``text`` column and, where documents are compared, an integer ``doc_id``. Most
return the input rows with result columns added. Other columns pass through unchanged regardless of name,
except that a result column overwrites an input column of the same name. Each text is processed in full, using
memory proportional to its length, and empty input produces empty output.

``jobs`` applies the operators to a folder of tables. Nothing else in the library depends on this package.
"""
