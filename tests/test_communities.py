"""Test community detection shuffle volume and result consistency across execution strategies."""

import random

from editwake.operators.communities import find_communities
from editwake.workspace import MaterializedFrame, save
from tests.support.compare import collect_tuples
from tests.support.costs import bytes_shuffled
from tests.support.session import force_large_table_paths, settings

NUM_EDITORS = 60


def circles(spark, name_length: int = 8) -> MaterializedFrame:
    """Build editor-page edges for six communities with random usernames and one page shared by all."""
    name_rng = random.Random(1)
    page_rng = random.Random(2)
    usernames = [name_rng.randbytes(name_length // 2).hex() for _ in range(NUM_EDITORS)]
    edges = [
        (username, page)
        for i, username in enumerate(usernames)
        for page in [
            -1,
            *page_rng.sample(range(i % 6, 60, 6), k=page_rng.randint(2, 7)),
        ]
    ]
    return save(spark.createDataFrame(edges, "username string, pageId long"), "links")


def test_usernames_are_not_shuffled_in_every_iteration(spark):
    name_length = 4_000
    edges = circles(spark, name_length)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_bytes = bytes_shuffled(spark, lambda: find_communities(edges))
    assert shuffle_bytes < 15 * NUM_EDITORS * name_length


def test_skew_handling_does_not_change_communities(spark, losses):
    edges = circles(spark)
    expected = sorted(collect_tuples(find_communities(edges).rows))
    with force_large_table_paths(spark):
        assert sorted(collect_tuples(find_communities(edges).rows)) == expected
    assert len(expected) == NUM_EDITORS and any(losses)
