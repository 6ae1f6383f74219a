"""Naive reference implementation of connected components."""

from collections.abc import Hashable, Iterable


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> list[set]:
    """Return the connected components of an undirected graph as sets of nodes."""
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return list(
        {id(members): members for members in component_by_node.values()}.values()
    )
