"""Dense arrays from sparse cells."""
from __future__ import annotations

from pyspark.sql import functions as F


def dense_lattice(cells_sorted, n_points):
    """Dense array of ``n_points`` (a number or column) values from cells sorted by lattice index ``k``.

    Each cell is preceded by as many nulls as the gap since the previous cell,
    and nulls fill the lattice after the last one: linear in the lattice size.
    """
    null = F.lit(None).cast("float")

    def piece(x, t):
        prev_k = F.coalesce(F.get(cells_sorted, t - 1)["k"], F.lit(-1))
        return F.concat(F.array_repeat(null, (x["k"] - prev_k - 1).cast("int")), F.array(x["value"]))

    head = F.flatten(F.transform(cells_sorted, piece))
    last_k = F.coalesce(F.get(cells_sorted, F.size(cells_sorted) - 1)["k"], F.lit(-1))
    n_points = F.lit(n_points) if isinstance(n_points, int) else n_points
    return F.concat(head, F.array_repeat(null, (n_points - 1 - last_k).cast("int")))
