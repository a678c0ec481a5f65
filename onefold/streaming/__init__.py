"""Structured Streaming jobs that keep tables up to date as Parquet deliveries arrive.

Masters and links are stored in published tables, because the match rules use different keys and other jobs also update
them. Late rows are never dropped. Each job returns its running ``StreamingQuery``.
"""
