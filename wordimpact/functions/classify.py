"""Waste classes from unit and hazard labels.

Quantities are only comparable within one unit, so every report groups by a
class (``tipo``) derived from the unit label and, for some feeds, the hazard
label.  Labels are matched exactly: case, spacing and accents matter, and
anything unrecognised, NULL included, falls into the catch-all ``Outro``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LIQUID = "Líquido"
SOLID = "Sólido"
OTHER = "Outro"

# Unit labels of the producer and carrier feeds, and the class each names.
PLAIN_UNIT_CLASSES = [("Litro", LIQUID), ("kilogramas", SOLID), ("Unidade", OTHER)]

# Unit labels of the storage and disposal feeds; 'Unidade (UN)' and every
# other label fall to the catch-all.
SYMBOL_UNIT_CLASSES = [("Litro (L)", LIQUID), ("kilogramas (kg)", SOLID), ("Unidade (UN)", OTHER)]

# Hazard labels and the suffix each adds to the unit class.
HAZARD_LABELS = [("Perigoso", "Perigoso"), ("Não Perigoso", "Não Perigoso")]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def classify_unit(unit: str | Column, rules=SYMBOL_UNIT_CLASSES) -> Column:
    """Class from the unit label alone; unrecognised or NULL gives ``Outro``."""
    u = _col(unit)
    expr = None
    for label, cls in rules:
        cond = u == label
        expr = F.when(cond, cls) if expr is None else expr.when(cond, cls)
    return expr.otherwise(OTHER)


def classify_unit_hazard(
    unit: str | Column, hazard: str | Column, rules=PLAIN_UNIT_CLASSES
) -> Column:
    """Class from unit and hazard: e.g. ``Líquido Perigoso``, seven labels in all.

    When either label is unrecognised or NULL the class is plain ``Outro``.
    """
    u, h = _col(unit), _col(hazard)
    expr = None
    for label, cls in rules:
        for hazard_label, suffix in HAZARD_LABELS:
            cond = (u == label) & (h == hazard_label)
            value = f"{cls} {suffix}"
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(OTHER)


def physical_state(unit: str | Column) -> Column:
    """Liquid, solid or other from either feed's unit spelling; hazard ignored."""
    u = _col(unit)
    return (
        F.when(u.isin("Litro", "Litro (L)"), LIQUID)
        .when(u.isin("kilogramas", "kilogramas (kg)"), SOLID)
        .otherwise(OTHER)
    )


def is_recognized(value: str | Column, labels: list[str]) -> Column:
    """True when a label is one of the recognised spellings (exact match)."""
    return F.coalesce(_col(value).isin(*labels), F.lit(False))
