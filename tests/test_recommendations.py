"""Test the recommendation fallback from community pages to globally popular pages."""

from editwake.models.recommendations import recommend_pages
from tests.support.compare import collect_tuples
from tests.support.costs import rows_shuffled
from tests.support.rows import change, make_stored_df


def test_falls_back_to_popular_pages_only_when_community_has_too_few_candidates(spark):
    community_ids, members = (0, 100), range(20)
    edits = [
        change(username=f"{community_id}-{member}", pageId=community_id + page)
        for community_id in community_ids
        for member in members
        for page in members
        if page != member
    ]
    stored_df = make_stored_df(spark, edits)

    def verify_and_measure_shuffle(per_editor: int) -> int:
        actual = []
        num_shuffled = rows_shuffled(
            spark,
            lambda: actual.extend(
                collect_tuples(recommend_pages(stored_df, per_editor))
            ),
        )
        assert sorted(actual) == sorted(
            (f"{community_id}-{member}", rank, page)
            for community_id in community_ids
            for member in members
            for rank, page in enumerate(
                [community_id + member, 100 - community_id][:per_editor], 1
            )
        )
        return num_shuffled

    assert verify_and_measure_shuffle(1) < verify_and_measure_shuffle(2) - len(edits)
