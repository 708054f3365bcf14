"""meteolake: hourly weather and air-quality observations as Spark jobs.

Layers:

* ``functions`` -- Column builders (JSON shape tests, numeric coercion, text
  cleaning, band labels, rounding, local-time keys).
* ``operators`` -- ``DataFrame -> DataFrame`` transforms (bronze parsing,
  cleaning, history analytics, gold reports, HTTP response pairing).
* ``sources`` -- readers for the stored tables and the bronze, silver, gold
  and history sinks.
* ``plans`` -- jobs that read tables from a folder and compose operators.
* ``streaming`` -- Structured Streaming jobs over arriving bronze rows.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
