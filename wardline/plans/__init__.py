"""The study's jobs, composed from the operators.

:class:`wardline.plans.stages.Study` builds every stage table lazily from the
six raw extracts; the other modules turn stages into analysis tables.  Each
public job function takes ``(spark, folder)`` where ``folder`` holds the raw
extracts, and returns a DataFrame; an optional ``params``
(:class:`wardline.plans.stages.StudyParams`) changes the study constants,
such as the cutoff date, the admission window or the lumping thresholds.
"""
