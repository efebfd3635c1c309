"""tablescope: the automatic first analysis of uploaded tables, as Spark jobs.

Readers live in ``tablescope.sources``, column expressions in
``tablescope.functions``, reusable operators in ``tablescope.operators``, the
queries in ``tablescope.plans`` and the streaming jobs in
``tablescope.streaming``.
"""

__version__ = "0.1.0"
