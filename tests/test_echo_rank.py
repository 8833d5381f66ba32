"""Test echo edges and PageRank against pure Python references, and check their plans for shuffles."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from crowdpulse.functions.times import SECOND
from crowdpulse.operators import coordination
from crowdpulse.primitives import graphs
from crowdpulse.session import materialize
from tests.compare import assert_rows
from tests.tables import at, create_table_df

pytestmark = pytest.mark.usefixtures("like_a_large_job")


@pytest.mark.parametrize("seconds", [2, 30])
def test_echoes_span_blocks_and_batches_and_shuffle_reactions_once(
    spark, capsys, seconds
):
    rng = random.Random(1)
    users = ["ann", "Ann", "", "ｚ", "🌟"]
    events = [
        (rng.choice("ab"), rng.randrange(400), rng.choice(users)) for _ in range(600)
    ]
    events += [("a", 20, rng.choice(users)) for _ in range(50)]
    expected = Counter(
        (user, prev_user)
        for (prev_emoji, prev_ts, prev_user), (emoji, ts, user) in pairwise(
            sorted(set(events))
        )
        if emoji == prev_emoji and user != prev_user and 0 < ts - prev_ts <= seconds
    )
    reactions = create_table_df(
        spark, "reactions", [(user, emoji, at(s), at(s)) for emoji, s, user in events]
    )
    edges = coordination.echoes(reactions, seconds * SECOND)
    edges.explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    assert_rows(edges, [(*pair, weight) for pair, weight in expected.items()])


@pytest.mark.parametrize("tile_edges", [8, 10_000])
def test_page_rank_does_not_reshuffle_tiled_edges(
    spark, monkeypatch, capsys, tile_edges
):
    rng = random.Random(2)
    pairs = [
        (rng.choice([0, rng.randrange(30)]), rng.randrange(5, 40)) for _ in range(300)
    ]
    out_degree, in_degree = (
        Counter(endpoints) for endpoints in zip(*pairs, strict=True)
    )
    nodes = {*out_degree, *in_degree}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(3):
        dangling_mass = sum(scores[node] for node in nodes - set(out_degree))
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target in pairs:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }

    monkeypatch.setattr(
        graphs, "materialize", lambda df: df.explain() or materialize(df)
    )
    weighted_edges = [(*pair, weight) for pair, weight in Counter(pairs).items()]
    edges = spark.createDataFrame(
        weighted_edges, "source long, target long, weight long"
    )
    ranks = graphs.page_rank(edges, 3, tile_edges=tile_edges)
    assert_rows(ranks, [(node, scores[node], in_degree[node]) for node in nodes])
    plans = capsys.readouterr().out
    assert (
        plans.count("SortMergeJoin [tile") == 3 and "hashpartitioning(tile" not in plans
    )


def test_echo_rank_is_empty_without_echoes(spark):
    reactions = create_table_df(spark, "reactions", [("ann", "👍", at(0), at(0))])
    assert_rows(coordination.echo_rank(reactions, iterations=2), [])
