import random
from collections import Counter, defaultdict
from itertools import combinations

from fanpulse.llm.candidates import build_cross_group_tiles, build_leader_tiles
from fanpulse.llm.components import connected_components
from tests.llm.support import smallest_reachable
from tests.support import assert_rows


def test_components_match_dfs_on_chain_star_and_random_graphs(frame):
    rng = random.Random(1)
    chain = rng.sample(range(-100, 100), 200)
    edges = list(zip(chain, chain[1:]))
    edges += [(999, spoke) for spoke in range(700, 999)]
    edges += [(rng.randrange(200, 600), rng.randrange(200, 600)) for _ in range(250)]
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)

    result = connected_components(
        frame(
            "a long, b long",
            [*edges, *edges[:9], (5000, 5000), (None, 3), (None, None)],
        )
    )
    assert_rows(
        result, [(node, root) for node, root in expected.items() if node != root]
    )


def test_empty_edge_list_returns_no_components(frame):
    assert connected_components(frame("a long, b long", [])).isEmpty()


def test_cross_group_pairs_appear_exactly_once_in_bounded_tiles(frame):
    multi_group_rows = [
        (0, node, 0 if node < 200 else node - node % 3, 1) for node in range(230)
    ]
    single_group_rows = [(1000, node, 1000, 1) for node in range(1000, 1050)]
    members = frame(
        "leader long, node long, group long, weight int",
        multi_group_rows + single_group_rows,
    )
    tiles = defaultdict(list)
    for row in build_cross_group_tiles(members, block_size=10).collect():
        tiles[row.leader, row.low_block, row.high_block].append(row)

    pair_counts = Counter(
        frozenset((a.node, b.node))
        for (_, low, high), rows in tiles.items()
        for a, b in combinations(rows, 2)
        if a.group != b.group and (low == high or a.block != b.block)
    )
    assert pair_counts == {
        frozenset((a[1], b[1])): 1
        for a, b in combinations(multi_group_rows, 2)
        if a[2] != b[2]
    }
    assert max(map(len, tiles.values())) <= 40
    assert all(any(row.group != 0 for row in rows) for rows in tiles.values())


def test_only_leader_is_replicated_to_every_block(frame):
    members = frame(
        "leader long, node long, weight int, n_blocks long",
        [(7, node, 1, 4) for node in range(7, 47)],
    )
    assert Counter(row.node for row in build_leader_tiles(members).collect()) == {
        7: 4,
        **dict.fromkeys(range(8, 47), 1),
    }
