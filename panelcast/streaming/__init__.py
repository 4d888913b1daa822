"""Streaming jobs that update stored tables as files arrive.

Corrections can arrive years late, so no job uses a watermark. Each job checkpoints alongside its output
and processes batches idempotently, so replaying a batch after a restart has no effect.
"""
