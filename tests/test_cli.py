import pytest

from linkmeter.catalog import JOBS
from linkmeter.cli import main
from tests.support.tables import collect_column, read_table_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)


def test_options_are_passed_to_job(spark, small_fleet, tmp_path):
    path_args = [
        "--source",
        small_fleet,
        "--output",
        str(tmp_path),
        "--result",
        str(tmp_path / "result"),
    ]
    main(["rate_resample", *path_args, "--resolutions", "600", "900"])
    assert set(
        collect_column(spark.read.parquet(str(tmp_path / "result")), "resolution_s")
    ) == {600, 900}
    assert (tmp_path / "archives" / "resolution_s=600").is_dir()


def test_streaming_job_accepts_files_per_batch_option(
    spark, small_fleet, tmp_path, capsys
):
    main(
        [
            "stream_trap_listener",
            "--source",
            small_fleet,
            "--output",
            str(tmp_path),
            "--files-per-batch",
            "1",
        ]
    )
    assert "trap_oid" in capsys.readouterr().out


def test_jobs_read_published_inventory_and_never_print_community_strings(
    spark, small_fleet, tmp_path, capsys
):
    main(["inventory_load", "--source", small_fleet, "--output", str(tmp_path)])
    capsys.readouterr()
    main(
        [
            "device_poll_list",
            "--source",
            str(tmp_path / "nothing"),
            "--inventory",
            str(tmp_path / "inventory"),
        ]
    )
    stdout = capsys.readouterr().out
    communities = [
        device["snmp_ro"]
        for device in read_table_rows(small_fleet, "devices")
        if device["snmp_ro"]
    ]
    assert "172.16.0.1" in stdout
    assert communities and not any(community in stdout for community in communities)
