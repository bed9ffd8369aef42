"""The snapshot stream: files landing late, restarts from the checkpoint, no duplicates."""

from __future__ import annotations

from golden import match_rows
from roundlens.sources import schemas
from roundlens.streaming import match_stream as MS


def _land(spark, folder, matches, header_matches):
    """Event and tick tables for all matches; header rows only for ``header_matches``."""
    for name, schema in schemas.TABLES.items():
        if name == "headers":
            continue
        rows = [r for m in matches for r in m[name]]
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    _append_headers(spark, folder, header_matches)


def _append_headers(spark, folder, matches):
    rows = [r for m in matches for r in m["headers"]]
    spark.createDataFrame(rows, schemas.HEADERS).coalesce(1).write.mode("append").parquet(
        f"{folder}/headers.parquet"
    )


def _run(spark, folder, out, ckpt):
    query = MS.start_match_stream(spark, folder, out, ckpt, available_now=True, files_per_batch=1)
    query.awaitTermination()
    assert query.exception() is None
    return sorted(tuple(r) for r in MS.read_stream_output(spark, out).collect())


def test_late_header_is_built_once_after_restart(spark, tmp_path):
    folder, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    golden = match_rows("golden.dem", "/r/golden.dem")
    twin = match_rows("twin.dem", "/r/twin.dem", map_name="de_twin")
    _land(spark, folder, [golden, twin], [golden])

    first = _run(spark, folder, out, ckpt)
    assert {r[0] for r in first} == {"golden.dem"} and len(first) == 4

    _append_headers(spark, folder, [twin])
    second = _run(spark, folder, out, ckpt)
    assert {r[0] for r in second} == {"golden.dem", "twin.dem"} and len(second) == 8
    assert [r for r in second if r[0] == "golden.dem"] == first

    # a restart with nothing new changes nothing
    assert _run(spark, folder, out, ckpt) == second
