"""Daily Spark pipeline that scores every user against every live ad offer.

``offerscore.plans`` runs the jobs, ``offerscore.operators`` provides the DataFrame transformations
they use, and ``offerscore.queries`` provides standalone queries that read directly from a
directory of source tables. See the README for the full package layout.
"""

__version__ = "0.1.0"
