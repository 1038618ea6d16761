"""An exact or approximate k-nearest-neighbour join between two tables of any size."""

from tabloom.operators.neighbours.join import APPROXIMATE_REACH, nearest_neighbours

__all__ = ["APPROXIMATE_REACH", "nearest_neighbours"]
