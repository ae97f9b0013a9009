"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973).

A node's children are keyed by their Hamming distance to it. By the triangle inequality, if a query is at
distance `d` from a node, any descendant within `radius` of the query is under an edge labeled from
`d - radius` to `d + radius`, so a search follows only those edges.

A tree is stored as an array of distinct fingerprints, with the root first, and an array of parent indices.
"""

import numpy as np

FINGERPRINT_BITS = 64
NO_NODE = -1


def build_tree(nodes: np.ndarray) -> np.ndarray:
    """Insert the fingerprints in order and return each node's parent index."""
    values = nodes.view(np.uint64).tolist()
    children: list[dict[int, int]] = [{} for _ in values]
    parents = np.full(len(values), NO_NODE, np.int32)
    for index, value in enumerate(values[1:], start=1):
        node = 0
        while (
            child := children[node].setdefault(
                (value ^ values[node]).bit_count(), index
            )
        ) != index:
            node = child
        parents[index] = node
    return parents


def search_tree(
    nodes: np.ndarray, parents: np.ndarray, queries: np.ndarray, radius: int
) -> np.ndarray:
    """Return all (query, fingerprint) pairs within `radius`, excluding exact matches, as an array of shape (2, n).

    The search is vectorized: all queries traverse the tree together, one level at a time.
    """
    # Distances are offset by the radius, so that edge lookups never go out of bounds.
    children = np.full(
        (len(nodes), FINGERPRINT_BITS + 1 + 2 * radius), NO_NODE, np.int32
    )
    children[parents[1:], _distance(nodes[1:], nodes[parents[1:]]) + radius] = (
        np.arange(1, len(nodes))
    )
    edge_offsets = np.arange(2 * radius + 1)

    pairs = [np.empty((2, 0), np.int64)]
    frontier = np.zeros(len(queries), np.int32)
    while len(queries):
        distances = _distance(queries, nodes[frontier])
        is_match = (distances > 0) & (distances <= radius)
        pairs.append(np.stack([queries[is_match], nodes[frontier[is_match]]]))
        candidates = children[frontier[:, None], distances[:, None] + edge_offsets]
        valid_edges = np.nonzero(candidates != NO_NODE)
        queries = queries[valid_edges[0]]
        frontier = candidates[valid_edges]
    return np.concatenate(pairs, axis=1)


def _distance(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.bitwise_count((first ^ second).view(np.uint64))
