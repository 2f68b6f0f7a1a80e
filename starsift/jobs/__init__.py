"""Batch jobs. Each reads its input path, writes its outputs and is safe to rerun after an interruption."""
