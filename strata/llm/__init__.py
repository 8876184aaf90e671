"""Preparing text for language-model training: ten operators on Spark DataFrames.

Each module holds one operator with its own interface and, below it, the job
that applies the operator to a whole table of a source folder.  Operators read
only the columns their docstrings name; any other column of the input is
ignored, so extra or clashing names do no harm.
"""
