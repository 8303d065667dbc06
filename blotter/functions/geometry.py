"""SQL expression builders for distances from the point in columns ``x`` and ``y`` to a list of centers.

Centers are passed as the array columns ``centers_x`` and ``centers_y``, and the arithmetic is unrolled over
their indices. This keeps it in generated code, which is compiled once and reused when the centers are updated.
"""

import math
from collections.abc import Iterable

_MAX_EXPONENT = 480


def array_literal(values: Iterable[float], data_type: str = "double") -> str:
    """Build a numeric array literal. Values are cast from strings to preserve full precision and infinities."""
    quoted = ", ".join(f"'{value}'" for value in values)
    return f"CAST(array({quoted}) AS array<{data_type}>)"


def squared_distance(index: int | str, scale: float = 1.0) -> str:
    """Build SQL for the squared distance to center ``index`` in units of ``scale``; null if it does not exist."""
    dx, dy = (
        f"({axis} - get(centers_{axis}, {index})) * {1 / scale!r}D" for axis in "xy"
    )
    return f"(pow({dx}, 2) + pow({dy}, 2))"


def compute_safe_scale(coordinates: Iterable[float]) -> float:
    """Return a power-of-two scale that prevents overflow in sums of squared distances; 1 for values up to 1e144.

    Dividing by a power of two loses no precision, so fitting on scaled coordinates finds the same centers.
    """
    _, exponent = math.frexp(max(map(abs, coordinates), default=0.0))
    return 2.0 ** max(exponent - _MAX_EXPONENT, 0)


def array_argmin(array_expr: str) -> str:
    """Build SQL for the zero-based index of an array's first minimum; null if it has no non-null elements."""
    return f"int(array_position({array_expr}, array_min({array_expr})) - 1)"
