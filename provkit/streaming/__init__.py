"""Structured Streaming jobs: running token counts with restartable progress."""

from provkit.streaming.word_counts import (
    current_word_counts,
    run_word_count_stream,
    running_word_counts,
    start_word_count_stream,
    streaming_lines,
)

__all__ = [
    "current_word_counts",
    "run_word_count_stream",
    "running_word_counts",
    "start_word_count_stream",
    "streaming_lines",
]
