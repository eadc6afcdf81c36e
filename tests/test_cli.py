"""The command line publishes a state and answers lookups from it."""

import os

from tagloom.__main__ import main


def test_publish_lookup_export(spark, data_root, scratch, capsys):
    lines = os.path.join(data_root, "sf0.001", "tweet_lines.parquet")
    state = os.path.join(scratch, "state")
    assert main(["publish", "--lines", lines, "--target", state]) == 0
    assert main(["lookup", "top", "--state", state, "--k", "3"]) == 0
    out = capsys.readouterr().out
    assert "top_hashtags" in out and "|0   |" in out
    assert main(["export", "--state", state, "--out", os.path.join(scratch, "cells")]) == 0
    assert spark.read.parquet(os.path.join(scratch, "cells")).count() > 0
