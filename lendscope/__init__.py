"""lendscope: distributed credit-risk analytics for lending portfolios on Apache Spark.

The package turns raw loan deliveries into a current loan book, cleans and
bands it, rates every loan with a points scorecard, fits and evaluates a
class-balanced default model with MLlib, scores whole portfolios and builds the
summary tables that monitoring dashboards read. Every step is a
``DataFrame -> DataFrame`` function, so jobs compose with ``df.transform`` and
Catalyst plans them end to end.
"""

__version__ = "0.1.0"
