"""Connected components of the subgraph local to a single task."""

import numpy as np


def label_connected_components(node_count: int, edges: np.ndarray) -> np.ndarray:
    """Label each 0-based node with the smallest node in its component; ``edges`` is 2 x N."""
    root = np.arange(node_count)
    while (root[edges[0]] != root[edges[1]]).any():
        endpoint_roots = root[edges]
        np.minimum.at(root, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return root
