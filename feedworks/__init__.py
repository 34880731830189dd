"""Build reliable tables from order and customer feeds with dirty data and duplicate deliveries.

Layers, from lowest to highest: ``functions`` (column expressions), ``operators`` (skew-tolerant
DataFrame operations), ``sources`` (file and warehouse I/O), ``model`` (business rules), and the
jobs in ``plans``, ``streaming`` and ``learning``.
"""

from feedworks.model.shop import Shop
from feedworks.session import build_session
from feedworks.sources.warehouse import Warehouse

__all__ = ["Shop", "Warehouse", "build_session"]
