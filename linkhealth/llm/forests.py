"""Task-local union-find, so that each task emits a forest instead of every linked pair."""

import numpy as np


def merge_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component after merging 2 x N `edges` into `roots`."""
    roots, edge_roots = roots.copy(), roots[edges]
    while (edge_roots := edge_roots[:, edge_roots[0] != edge_roots[1]]).size:
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        edge_roots = roots[edge_roots]
    return roots
