"""Tests for streaming jobs across restarts, using simulated failures and synthetic malformed lines."""

import pytest
from pyspark.errors import StreamingQueryException
from placewright.storage import list_partition_numbers
from placewright.streaming import funnel
from placewright.streaming.chunks import Landing
from tests.support.rows import export_line, square, make_lines_df

CAFE = {"amenity": "cafe", "name": "Corner"}


@pytest.fixture
def landing(spark, tmp_path):
    return Landing(spark, str(tmp_path / "landing"), files_per_chunk=1)


@pytest.fixture
def land(spark, landing):
    """Provide a function that writes each list of lines to the landing folder as one file (one micro-batch)."""
    first_ids = iter(range(0, 10_000, 100))

    def write_batches(*batches):
        for lines in batches:
            lines_df = make_lines_df(spark, lines, first_id=next(first_ids))
            lines_df.write.parquet(landing.folder, mode="append")

    return write_batches


@pytest.fixture
def many_sites(spark):
    """Return 200 site relations in each of two regions, each with one member node that shares its ID."""
    sites = [f"r{n} Ttype=site Mn{n}@" for n in range(200)]
    return make_lines_df(
        spark, [(region, site) for region in ("north", "south") for site in sites]
    )


def crash_after_second_write(monkeypatch, module, job):
    """Run a job and inject a failure after its second micro-batch is written but before it is committed."""

    def failing_write(df, path):
        result = original_write_once(df, path)
        if path.endswith("=1"):
            raise RuntimeError("made-up stop")
        return result

    original_write_once = module.write_once
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up stop"
    ):
        patch.setattr(module, "write_once", failing_write)
        job()


def test_funnel_does_not_double_count_after_restart(
    spark, landing, land, tmp_path, monkeypatch
):
    def read_counts():
        return {
            row.outcome: tuple(row[2:])
            for row in funnel.read_funnel(spark, work_dir).collect()
        }

    work_dir = str(tmp_path / "work")
    line_length = len(export_line(CAFE))
    land([export_line(CAFE), "\x1e"], [export_line(CAFE), "{ü"])
    crash_after_second_write(
        monkeypatch, funnel, lambda: funnel.update_funnel(landing, work_dir)
    )
    assert read_counts() == {
        "kept": (2, 2 * line_length, 100),
        "blank": (1, 1, 1),
        "malformed": (1, 3, 101),
    }
    land([export_line(CAFE)])
    funnel.update_funnel(landing, work_dir)
    assert read_counts() == {
        "kept": (3, 3 * line_length, 200),
        "blank": (1, 1, 1),
        "malformed": (1, 3, 101),
    }


def test_replay_splits_input_into_multiple_micro_batches(spark, tmp_path):
    landing = Landing.replay(
        make_lines_df(spark, ["x"] * 10), str(tmp_path / "landing")
    )
    assert len(landing.arrived().inputFiles()) == 3 * landing.files_per_chunk
    assert landing.arrived().count() == 10
