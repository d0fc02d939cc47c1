"""switchyard: a Spark warehouse for overlapping call-centre exports.

It turns four overlapping, inconsistently formatted call feeds and two
lookup exports into a clean fact table (one row per call, newest version
wins), agent / manager / date dimensions, daily scorecards, rankings,
calendar rolling averages, a measure layer that works at any grain, and
data-quality and reconciliation checks.

Layout:

* ``functions`` - Column-level helpers (strict parsing, calendar attributes,
  safe means and rates).
* ``sources``   - feed and lookup readers, table and CSV writers.
* ``operators`` - generic DataFrame operators (latest version per key,
  lookups with a match marker, ranks, rolling windows, reconciliation,
  constraint checks).
* ``plans``     - the call-centre jobs built from those operators.
* ``streaming`` - the same version resolution kept current from streams.
* ``queries``   - every job as a function of ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
