"""Structured Streaming jobs that incrementally update stored tables as files arrive.

No watermark is set, because reviews can arrive years late and must still be counted. State size grows with
the number of grouping keys (product-months, label pairs, categories), not with the number of rows.
"""
