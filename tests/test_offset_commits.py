"""Saved offsets only move after the results of the same messages are written."""

import pytest

from caseflow.plans import offsets, reports, supply


@pytest.mark.parametrize("commit, module, step, topic, group", [
    (offsets.commit_supply_offsets, supply, "ledger", "relief_supply", "supply-ledger"),
    (offsets.report_offset_commits, reports, "write_board", "outbreak_reports", "report-board"),
])
def test_offsets_are_saved_after_the_results(spark, data_root, workdir, monkeypatch, commit, module, step, topic, group):
    folder, target = f"{data_root}/sf0.001", f"{workdir}/offsets"
    before = {tuple(r) for r in commit(spark, folder, target=target).collect()}
    assert any(r[0] == topic and r[2] == group for r in before)

    def fail(*_args, **_kwargs):
        raise OSError("made up for the test: the result table cannot be written")

    monkeypatch.setattr(module, step, fail)
    with pytest.raises(OSError):
        commit(spark, folder, group="another-group", target=target)
    table = offsets.KeyedTable(spark, target, offsets.off.OFFSET_KEYS, offsets.OFFSETS)
    assert table.current_version() == 2
    assert {tuple(r) for r in table.read().collect()} == before
