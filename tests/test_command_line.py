import pytest

from sealbook.cli import build_parser, main
from sealbook.jobs import all_jobs


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in all_jobs())


def test_job_accepts_options_and_writes_output(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(["recent_preconfs", sample_dir, "--limit", "3", "--output", output_path])
    assert spark.read.parquet(output_path).count() == 3
    with pytest.raises(Exception, match="already exists"):
        main(["recent_preconfs", sample_dir, "--output", output_path])


def test_job_writes_to_specified_store_dir(sample_dir, store, capsys):
    main(["preconf_txs", sample_dir, "--store-dir", store.folder.path])
    assert "decayed_bid_eth" in capsys.readouterr().out
    assert store.derived("preconf_txs").exists()
