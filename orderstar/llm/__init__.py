"""Operators that prepare large text corpora for language-model training.

Each module holds one operator with its own general interface; ``queries``
applies them to the tables of a folder.  Nothing outside this package imports
it.  On a cluster the package must be importable on the executors (for
instance through ``--py-files``), and ``spark.checkpoint.dir`` must name
shared storage, where intermediate tables are written.
"""
