"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general DataFrame interface and a ``run_*`` entry
point taking (spark, root), where ``root`` is the folder of the landed tables.  Texts may
be NULL, empty or very long, ids may be NULL or repeated, and tables may be empty; each
module states what such rows give.
"""
