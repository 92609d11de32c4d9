import random

import pytest

from broadsheet.operators.deadlines import earliest_deadline_first
from broadsheet.session import scratch_space, clone_session


def brute_force_schedule(jobs: list[tuple]) -> dict:
    pending, slots, slot = set(jobs), {}, 0
    while pending:
        slot = max(slot, min(release for _, _, release in pending))
        job = min(job for job in pending if job[2] <= slot)
        pending.remove(job)
        slots[job[1]], slot = slot, slot + 1
    return slots


@pytest.mark.parametrize("local_bits", [6, 11])
def test_earliest_deadline_first_matches_brute_force(spark, local_bits):
    no_coalesce_session = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    rng = random.Random(local_bits)
    release_times = [0] * 150 + [rng.randrange(600) for _ in range(340)] + [10**15] * 10
    jobs = [
        (release + rng.choice([1, 2, 30, 400]), name, release)
        for name, release in enumerate(release_times)
    ]
    jobs_df = no_coalesce_session.createDataFrame(
        jobs, "deadline long, name int, release long"
    )

    with scratch_space(no_coalesce_session) as store:
        slots = (
            earliest_deadline_first(jobs_df, ["name"], store, local_bits)
            .select("name", "slot")
            .collect()
        )

    assert sorted(slots) == sorted(brute_force_schedule(jobs).items())
