"""spotmix: marketing-mix data preparation on Apache Spark.

Turns TV airing logs, daily KPI uploads and daily media uploads of many brands
into regression-ready day tables, with ingestion, reports, incremental and
streaming maintenance. See README.md for the layout and the rules.
"""

__version__ = "0.1.0"
