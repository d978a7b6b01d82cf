"""Structured Streaming jobs: continuous quality metrics, wide table, loads and landing.

Every job keeps its progress in a checkpoint folder, so a stop and restart
resumes without losing or repeating input; sinks are idempotent per
micro-batch (a replayed batch overwrites its own output).
"""
