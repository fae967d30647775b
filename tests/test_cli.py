"""The command line runs the daily load with its hand-off, and indexes a Markdown folder."""

from __future__ import annotations

import os
import tempfile

from ledgerline import cli
from ledgerline.plans.tables import SAMPLE_SALT
from ledgerline.session import SALT_CONF
from ledgerline.sources.lake import latest_version, read_latest


def test_daily_run_with_refresh_and_folder_index(spark, sf_small, capsys):
    root = tempfile.mkdtemp(prefix="cli-")
    spark.conf.set(SALT_CONF, "salt-for-the-cli-test")
    try:
        export = os.path.join(sf_small, "retail_lines.parquet")
        cli.main(["daily", "--export", export, "--format", "parquet", "--root", root, "--run-id", "r1", "--refresh"])
    finally:
        spark.conf.set(SALT_CONF, SAMPLE_SALT)
    out = capsys.readouterr().out
    assert "monthly_stats" in out and "rebuilt" in out
    assert read_latest(spark, f"{root}/refresh_history").count() == 1
    docs = tempfile.mkdtemp(prefix="cli-docs-")
    # A made-up report file for the test.
    with open(os.path.join(docs, "r.md"), "w", encoding="utf-8") as fh:
        fh.write("# R\nintro\n## Part\nbody\n")
    cli.main(["index", "--docs", docs, "--root", root])
    assert "[r.md]" in capsys.readouterr().out
    index = spark.read.parquet(latest_version(spark, f"{root}/index"))
    assert sorted(r["section"] for r in index.collect()) == ["Introduction", "Part"]
