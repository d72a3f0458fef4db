"""Exact geographic nearest-site matching on Spark, for tables and streams.

A *ping* is one reported user position (``user_id, lat, lng``); a *site* is
a fixed point such as an airport (``site_id, site_lat, site_lng``).  The
package decodes dirty position messages and CSV file drops, validates the
site table, finds each ping's or user's nearest site by great-circle
distance, and publishes, reports on and audits the matches, in batch or with
Structured Streaming.

Subpackages:

* :mod:`nearfield.functions` - column expressions (coordinate parsing,
  payload splitting, haversine distance, unit vectors).
* :mod:`nearfield.sources` - readers and decoders for the position topic,
  the airport table and its change topic, and user CSV file drops.
* :mod:`nearfield.operators` - the nearest-site search and everything built
  on its matches (reports, audits, site table upserts).
* :mod:`nearfield.streaming` - the streaming service and its variants.
* :mod:`nearfield.plans` - end-to-end jobs of ``(spark, tables_dir)``.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
