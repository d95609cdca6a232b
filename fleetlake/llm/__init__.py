"""Preparing text corpora for training language models.

Each module holds one operator over DataFrames: main-text extraction from web pages, removal of
repeated lines, exact and near-duplicate detection, token counts, web archives with an index,
mixing of sources, a quality classifier, sharding and benchmark decontamination. ``queries``
applies them to a folder of tables.
"""
