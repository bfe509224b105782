"""querylens: fleet-scale slow-query review on Apache Spark.

The library reads what a fleet of MySQL, Percona and MariaDB servers left
behind (settings, counters, slow logs, plan text, table definitions and cost
constants), and turns it into configuration reports, health metrics, query
digests, schema worklists and literal-free plan text that can be shared.

Every job is a chain of DataFrame transformations keyed by ``collection_id``
(one snapshot of one server), so the same code runs on one laptop core or on a
thousand executors.
"""

from querylens.session import build_session, work_dir
from querylens.tables import Landed

__all__ = ["Landed", "build_session", "work_dir"]
