"""Structured Streaming jobs that update results incrementally as files arrive.

Late rows are never dropped, so there are no watermarks. Job state is persisted in keyed stores
rather than held in executor memory.
"""
