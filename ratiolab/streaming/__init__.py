"""Streaming jobs.

The study's inputs are finished files (labelled tables, run logs written as
cells finish, saved frequency tables), so every job is a bounded batch plan
and this package holds none.
"""
