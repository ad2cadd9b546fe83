"""tillroll: commerce analytics for print-on-demand shops on Apache Spark.

Raw landings from shop, advertising, production and payout APIs go in;
validated daily KPIs, long-format metrics, order, session, production and
payout facts come out. Every operator is a ``DataFrame -> DataFrame``
transformation built from Spark's own functions, so the same code serves
one day or years of history.
"""

__version__ = "0.1.0"
