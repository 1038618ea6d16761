"""Per-dataset correlation matrices, computed on pairwise complete observations.

Every method returns ``column_a``, ``column_b``, ``n_pairs`` and ``coefficient`` for all ordered pairs, including the
diagonal. The coefficient is null when either column is constant over the pair's complete rows.
"""

from tabloom.operators.correlation.kendall_estimate import approx_kendall_matrix

__all__ = ["approx_kendall_matrix"]
