"""Net cargo weight: gross weight less the container's tare."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTAINERISED = "Conteinerizada"
EMPTY = "Vazio"
# Container tare in tonnes by box size.
TARE_TONNES = {"20": 2.12, "40": 4.0}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_weight(packaging, state, size, gross, tare: dict[str, float] | None = None) -> Column:
    """First match wins: packaging other than containerised keeps the gross weight
    (NULL packaging counts as containerised); an empty box weighs 0; a known size
    subtracts its tare; anything else keeps the gross.  Nothing is clamped at zero."""
    packaging, state, size, gross = (_col(c) for c in (packaging, state, size, gross))
    expr = F.when(packaging.isNotNull() & (packaging != CONTAINERISED), gross).when(
        state == EMPTY, F.lit(0.0)
    )
    for box, tonnes in (tare or TARE_TONNES).items():
        expr = expr.when(size == box, gross - F.lit(float(tonnes)))
    return expr.otherwise(gross)
