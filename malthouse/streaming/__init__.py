"""Structured Streaming versions of the refinery: silver, gold counts, cut-off counts, file checks.

Every job keeps its progress in a checkpoint folder, so a stopped query resumes
where it stopped and re-emits nothing.
"""
