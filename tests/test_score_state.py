"""Test the keyed streaming state used for time-decayed tag scores."""

from hashpulse.plans.trends.scores import scores_job
from hashpulse.streaming.replay import Replay
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.made_up import post, write_tables


def test_bucketed_state_limits_row_updates_and_preserves_per_tag_scores(
    spark, tmp_path
):
    texts = [
        " ".join(f"#t{n}" for n in range(0, 10_000, step))
        for step in (2, 3, 5, 7, 2, 1)
    ]
    posts = [post(n, 20.5 * n, text) for n, text in enumerate(texts)]
    data_dir = write_tables(tmp_path, posts=posts)
    replay = Replay(spark, data_dir, "posts", slices=3)
    job = replay.run(scores_job, replay.stream("posts"))
    assert_same_rows(job.read("scores"), brute_force.decayed_tag_scores(data_dir))
    recent_progress = job.queries[0].recentProgress
    assert (
        0
        < sum(progress.stateOperators[0].numRowsUpdated for progress in recent_progress)
        < 5_000
    )
