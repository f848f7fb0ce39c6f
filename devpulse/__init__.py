"""devpulse: developer-community analytics as Spark jobs.

The package turns a code-hosting event feed into incrementally maintained
contribution state, tracks smart-contract deployments per wallet and chain,
joins both with badge awards into one profile per developer, and runs
notifications (audience rights, expansion, channel routing, retries and
inboxes) as table operations.

Layout:

* ``sources``    typed reads of stored tables and landed feeds
* ``functions``  column expressions shared by the jobs (times, repo names, ids, JSON)
* ``operators``  ``DataFrame -> DataFrame`` steps, one function per step
* ``plans``      end-to-end jobs that chain operators and write next table versions
* ``streaming``  Structured Streaming drivers that reuse the batch steps
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
