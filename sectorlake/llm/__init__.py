"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames; ``jobs`` applies them to a folder
of tables.  Intermediate tables go to the cluster's shared folder (see
``sectorlake.session``), so a lost executor only costs its own tasks.
"""
