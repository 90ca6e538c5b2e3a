"""The streaming jobs show each micro-batch besides storing it."""

import pytest

from wordmill.plans import streams


@pytest.mark.parametrize("job", [streams.stream_sentiment, streams.stream_entities])
def test_batches_are_shown(spark, sf0001, capsys, job):
    stored = job(spark, sf0001)
    shown = capsys.readouterr().out
    assert "-- batch 0" in shown and "only showing top 20 rows" in shown
    header = next(line for line in shown.splitlines() if line.startswith("|"))
    assert {"text", "result"} <= {name.strip() for name in header.split("|")}
    assert stored.count() > 20
