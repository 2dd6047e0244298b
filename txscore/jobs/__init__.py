"""Batch jobs. Each reads its input from storage, applies operators and writes its output."""
