"""harmonia: harmonise multi-year developer-survey exports on Spark.

The package conforms yearly survey exports with different layouts to one
respondent schema, normalises the answers, and publishes a respondent-level
fact table plus yearly language-popularity marts.  Every transform is a lazy
DataFrame or Column expression so that Catalyst plans the whole job.

Sub-packages:

* ``functions`` -- Column-level rules (recoders, normalisers, language flags).
* ``operators`` -- DataFrame operators (ids, unions, marts, profiling, analytics).
* ``sources``   -- readers and writers (CSV export records, archives, pages, tables).
* ``plans``     -- edition specs and the jobs that tie operators together.
* ``streaming`` -- Structured Streaming versions of the ingest and count jobs.
"""

__version__ = "0.1.0"
