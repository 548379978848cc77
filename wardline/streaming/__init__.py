"""Structured Streaming jobs that keep the study's tables current as records arrive.

* :mod:`wardline.streaming.doses` links doses to stay-days as they are
  documented and keeps running daily dose counts.
* :mod:`wardline.streaming.theatre` keeps running daily theatre counts.
* :mod:`wardline.streaming.stays` merges arriving admission records into the
  clean stay table by encounter key.

Every job writes through a checkpoint location, so a stopped query resumes
where it left off without losing or repeating records.
"""
