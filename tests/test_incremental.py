"""The stored snapshot table: new matches, reruns and re-deliveries."""

from __future__ import annotations

from datetime import datetime

from golden import match_rows, write_tables
from roundlens import jobs
from roundlens.plans import incremental as INC


def _rows_by_match(df):
    out: dict[str, list] = {}
    for r in df.collect():
        out.setdefault(r["demo_file"], []).append(tuple(r))
    return {k: sorted(v) for k, v in out.items()}


def _redelivered(demo_file: str, map_name: str) -> dict:
    rows = match_rows(demo_file, f"/r/{demo_file}", map_name)
    h = rows["headers"][0]
    rows["headers"][0] = h[:-1] + (datetime(2026, 2, 1, 0, 0, 0),)
    return rows


def test_store_follows_new_and_redelivered_matches(spark, tmp_path):
    store = str(tmp_path / "store")
    first = write_tables(spark, str(tmp_path / "a"), [match_rows("golden.dem", "/r/golden.dem")])
    got = _rows_by_match(INC.refresh(spark, first, store))
    assert set(got) == {"golden.dem"} and len(got["golden.dem"]) == 4

    both = write_tables(
        spark, str(tmp_path / "b"),
        [match_rows("golden.dem", "/r/golden.dem"), match_rows("twin.dem", "/r/twin.dem")],
    )
    want = _rows_by_match(jobs.match_dataset_frame(spark, both))
    assert _rows_by_match(INC.refresh(spark, both, store)) == want
    assert INC.delivery_log(spark, store).count() == 2

    # a rerun with nothing new changes nothing and logs nothing
    assert _rows_by_match(INC.refresh(spark, both, store)) == want
    assert INC.delivery_log(spark, store).count() == 2

    # a newer delivery of one match replaces only that match's rows
    again = write_tables(
        spark, str(tmp_path / "c"),
        [_redelivered("golden.dem", "de_remade"), match_rows("twin.dem", "/r/twin.dem")],
    )
    after = _rows_by_match(INC.refresh(spark, again, store))
    assert after["twin.dem"] == want["twin.dem"]
    assert len(after["golden.dem"]) == 4 and {r[-1] for r in after["golden.dem"]} == {"de_remade"}
    assert INC.delivery_log(spark, store).count() == 3


def test_store_keeps_matches_whose_files_are_gone(spark, tmp_path):
    store = str(tmp_path / "store")
    both = write_tables(
        spark, str(tmp_path / "b"),
        [match_rows("golden.dem", "/r/golden.dem"), match_rows("twin.dem", "/r/twin.dem")],
    )
    INC.refresh(spark, both, store)
    only_twin = write_tables(spark, str(tmp_path / "t"), [match_rows("twin.dem", "/r/twin.dem")])
    assert set(_rows_by_match(INC.refresh(spark, only_twin, store))) == {"golden.dem", "twin.dem"}
