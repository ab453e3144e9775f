"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator as DataFrame functions: tokenising, licence
scans, web archives, token files, duplicate and leaked text, vector search and
text classifiers. They work on whole documents and hold a bounded number of
bytes per task.
"""
