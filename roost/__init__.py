"""roost: Spark jobs for short-term-rental data.

The package cleans landing host, listing and review tables, stages warehouse
sources, builds a star schema and per-host summaries, classifies calendar notes,
approves listings against market policies and checks data quality.  Every job
is a function from DataFrames to a DataFrame built from Spark's own
expressions, so Catalyst plans and distributes the work.

Layout:

* ``roost.functions``  -- column expressions (parsing, text rules, keys, dates)
* ``roost.operators``  -- table operators (cleaning, staging, marts, rules, checks)
* ``roost.sources``    -- reading landing/source tables and publishing results
* ``roost.plans``      -- runnable jobs that read a data folder and return results
* ``roost.streaming``  -- Structured Streaming versions of the incremental jobs
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

# Version of the stored-state layouts and rules.  Jobs that go on from
# earlier runs key their folders by it, so a release that changes what a job computes starts new
# state instead of resuming tables written under the old rules.
STATE_VERSION = "4"
