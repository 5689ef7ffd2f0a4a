"""Check that the changelog nets to the latest version per key and keeps its state in the JVM."""

from random import Random

from groundswell.schema import LONG, struct
from groundswell.streaming.newest import latest_version_changelog
from tests.support.feeding import Feed


def test_changelog_nets_to_latest_versions_after_every_trigger(spark, tmp_path, capsys):
    feed = Feed(spark, tmp_path, struct(seat=LONG, time=LONG, guests=LONG))
    rng, changes, latest_by_key = Random(1), [], {}
    with feed.job() as job:
        changelog_df = latest_version_changelog(feed.rows, ["seat"])
        job.for_each_trigger(
            "q", changelog_df, lambda df, _: changes.extend(df.collect()), "update"
        )
        for _ in range(4):
            rows = [tuple(rng.randrange(30) for _ in range(3)) for _ in range(40)]
            feed.land(*(dict(zip(feed.rows.columns, row)) for row in rows * 2))
            job.catch_up()
            for row in rows:
                latest_by_key[row[0]] = max(row, latest_by_key.get(row[0], row))
            inserts, retractions = (
                [row[:3] for row in changes if row.sign == sign] for sign in (1, -1)
            )
            assert sorted(inserts) == sorted([*retractions, *latest_by_key.values()])
        job.queries["q"].explain()
    assert "StateStoreSave" in capsys.readouterr().out
