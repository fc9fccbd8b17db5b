"""Whole jobs, each a function of (spark, data folder) returning its result DataFrame.

A data folder holds the tables ``ticks``, ``trade_messages``, ``ema_documents``,
``books`` and ``book_changes`` as ``<name>.parquet``.
"""
