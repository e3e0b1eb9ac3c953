"""Streaming jobs that incrementally update tables as crawl files arrive.

Rows can arrive weeks late and must still be included, so no stream uses a watermark. Instead, each
micro-batch writes a partial result that can be merged with the others in any order.
"""
