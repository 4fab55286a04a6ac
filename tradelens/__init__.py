"""Trade transaction reports on Spark.

Start from :mod:`tradelens.plans.text_jobs` (reports over delivered text extracts),
:mod:`tradelens.plans.reports` (the eight reports over typed rows),
:mod:`tradelens.plans.batch` (all eight in one pass, the header-leak audit) and
:mod:`tradelens.streaming.feed` (the same work on files as they land). The command
line is ``python -m tradelens``.
"""
