"""Tests that updates are applied to a snapshot without shuffling unaffected rows."""

from quayfacts.files import Location
from quayfacts.snapshot import Snapshot
from quayfacts.sources.revisions import UpdateTracker
from tests.support.exports import session, write_exports
from tests.support.results import collect_tuples


def test_sessions_without_updates_preserve_file_order(sliced_spark, tmp_path):
    ids = list(range(300, 0, -1))
    updates = [session(7, 0, "FAILED"), session(400, 0, "FAILED")]
    source = write_exports(
        tmp_path,
        scraping_sessions=[session(id, id) for id in ids],
        session_updates=updates,
    )
    snapshot = Snapshot(sliced_spark, source)
    log_location = Location(sliced_spark, str(tmp_path / "log"))
    current_df = UpdateTracker(
        snapshot.sessions, snapshot.session_updates, ["id"], log_location
    ).current()
    assert [row.id for row in current_df.collect() if row.status == "COMPLETED"] == [
        id for id in ids if id != 7
    ]
    assert collect_tuples(current_df.where("status = 'FAILED'"), "id") == [(7,), (400,)]
