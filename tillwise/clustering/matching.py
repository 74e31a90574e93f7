"""Match new segment labels to existing ones."""

import numpy as np


def solve_max_assignment(weights: np.ndarray) -> np.ndarray:
    """Return each row's column in the maximum-weight assignment of a square matrix.

    Uses the Hungarian algorithm, assigning one row at a time along the shortest augmenting path.
    """
    size = len(weights)
    slack = (weights.max(axis=1, keepdims=True) - weights).astype(float)
    matched_row = np.full(size, -1)
    for row in range(size):
        cost = slack[row].copy()
        predecessor = np.full(size, -1)
        visited = np.zeros(size, bool)
        while matched_row[column := np.where(visited, np.inf, cost).argmin()] >= 0:
            visited[column] = True
            new_cost = cost[column] + slack[matched_row[column]]
            improved = ~visited & (new_cost < cost)
            cost[improved], predecessor[improved] = new_cost[improved], column

        # Update reduced costs so that slack is zero along the path and non-negative elsewhere.
        delta = cost[column] - cost[visited]
        slack[:, visited] += delta
        slack[matched_row[visited]] -= delta[:, None]
        slack[row] -= cost[column]
        while predecessor[column] >= 0:
            matched_row[column], column = (
                matched_row[predecessor[column]],
                predecessor[column],
            )
        matched_row[column] = row
    return matched_row.argsort()
