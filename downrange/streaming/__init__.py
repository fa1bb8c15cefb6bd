"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job processes all new input and then returns its table. When rerun with the same
``output_dir``, after an interruption or on a schedule, it resumes from its checkpoint without
losing or duplicating rows. No job uses a watermark, so rows are never dropped for arriving late.
"""
