"""Plan shape: time filters reach the scan, columns are pruned, Python runs only where intended."""

import re

import pytest
from conftest import plan_text


def test_frame_decoding_stays_in_codegen(spark, sf001):
    from loam.plans import feeds

    plan = plan_text(feeds.decode_feed_messages(spark, sf001))
    # Formatted plans mark operators inside whole-stage code generation with "* ".
    assert re.search(r"\* Project", plan) and not re.search(r"(?<!\* )Project \(", plan.split("\n\n")[0].replace("+- ", "").replace(":- ", ""))
    assert "Python" not in plan
