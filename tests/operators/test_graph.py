from itertools import pairwise
from random import Random

import pytest

from pairgauge.operators.chains import resolve_chains
from pairgauge.operators.graph import find_bridges, connected_components
from pairgauge.operators.skew import HOT_KEY_ROWS_SETTING
from tests.support.compare import assert_same_rows, index_by_key, to_sorted_tuples
from tests.support.rows import make_dataframe


def make_mixed_graph():
    """Build a graph with a long path, a hub, a cycle with a tail, a self-loop, and random and parallel edges."""
    rng = Random(2)
    edges = list(pairwise(f"path{i}" for i in rng.sample(range(120), 120)))
    edges += [("hub", f"leaf{i}") for i in range(60)] + [("leaf0", "path7")]
    edges += list(pairwise(["tail", "ring0", "ring1", "ring2", "ring3", "ring0"]))
    edges += [(f"v{rng.randrange(70)}", f"v{rng.randrange(70)}") for _ in range(75)]
    return [
        *edges,
        ("loop", "loop"),
        ("", "twin"),
        ("twin", ""),
        ("x", "y"),
        ("x", "y"),
    ]


def find_reachable_nodes(edges, start):
    visited, frontier = set(), {start}
    while frontier:
        visited |= frontier
        frontier = {
            vertex for edge in edges if frontier.intersection(edge) for vertex in edge
        } - visited
    return visited


@pytest.mark.parametrize("hub_degree", [20, 1000])
def test_connected_components_match_bfs(configure, hub_degree):
    configure({HOT_KEY_ROWS_SETTING: hub_degree})
    edges = make_mixed_graph()
    reachable_by_vertex = {
        vertex: find_reachable_nodes(edges, vertex) for vertex in set().union(*edges)
    }
    components_df = connected_components(make_dataframe(edges, u="string", v="string"))
    assert index_by_key(components_df, "vertex", "component", "component_size") == {
        vertex: (min(reachable), len(reachable))
        for vertex, reachable in reachable_by_vertex.items()
    }


@pytest.mark.parametrize("hub_degree", [20, 1000])
def test_bridges_match_brute_force_edge_removal(configure, hub_degree):
    configure({HOT_KEY_ROWS_SETTING: hub_degree})
    edges = make_mixed_graph()
    expected = []
    for i, (u, v) in enumerate(edges):
        component_size = len(find_reachable_nodes(edges, u))
        reachable = find_reachable_nodes(edges[:i] + edges[i + 1 :], u)
        split_sizes = (
            (None, None)
            if v in reachable
            else (len(reachable), component_size - len(reachable))
        )
        expected.append((u, v, component_size, v not in reachable, *split_sizes))
    assert_same_rows(
        to_sorted_tuples(find_bridges(make_dataframe(edges, u="string", v="string"))),
        expected,
    )


def test_chains_resolve_to_terminal_node_or_null_for_cycles():
    chain_edges = [(f"n{hops}", f"n{hops - 1}") for hops in range(1, 71)]
    cyclic_edges = [
        ("a", "b"),
        ("b", "a"),
        ("c", "d"),
        ("d", "e"),
        ("e", "c"),
        ("f", "c"),
        ("g", "f"),
    ]
    resolved_df = resolve_chains(
        make_dataframe(
            [*chain_edges, *cyclic_edges, ("side", "n64")], node="string", next="string"
        )
    )
    assert index_by_key(resolved_df, "node", "end", "hops") == {
        **{f"n{hops}": ("n0", hops) for hops in range(1, 71)},
        **dict.fromkeys("abcdefg", (None, None)),
        "side": ("n0", 65),
    }


@pytest.mark.usefixtures("as_on_a_cluster")
def test_chains_resolve_through_hot_key(configure):
    configure({HOT_KEY_ROWS_SETTING: 10})
    leaf_edges = [(f"leaf{i}", "n4") for i in range(100)]
    chain_edges = [(f"n{hops}", f"n{hops - 1}") for hops in range(1, 5)]
    resolved_df = resolve_chains(
        make_dataframe(leaf_edges + chain_edges, node="string", next="string")
    )
    assert (
        to_sorted_tuples(resolved_df.where("node like 'leaf%'"), "end", "hops")
        == [("n0", 5)] * 100
    )
