"""Column roles of a churn table.

Nothing in the library hard-codes a bank column: the id, the outcome, the
value that means "stayed" and the number of trailing columns to drop are
named here and passed to every operator.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ChurnColumns:
    """Names and conventions of a labelled customer table."""

    id_col: str = "CLIENTNUM"
    outcome_col: str = "Attrition_Flag"
    # The outcome value that maps to target 0; every other value, null
    # included, maps to 1.
    negative_value: str = "Existing Customer"
    label_col: str = "target"
    # Trailing columns dropped by position before training (stale vendor
    # scores in the snapshots this was built for).
    trailing: int = 2


DEFAULT_COLUMNS = ChurnColumns()
