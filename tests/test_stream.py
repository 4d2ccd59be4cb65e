import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from tests.conftest import rows_of
from tests.test_json import written_notes
from vitalake.plans import consultations as jobs
from vitalake.sources.tables import read_table
from vitalake.streaming import consultations as stream


def test_batch_stopped_between_sinks_is_replayed(spark, sf001, monkeypatch):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, sinks, progress = f"{base}/landing", f"{base}/sinks", f"{base}/progress"
    raw = read_table(spark, sf001, "consultations").union(written_notes(spark))
    raw.repartition(4).write.parquet(landing)

    def run():
        stream.start_consultation_stream(spark, landing, sinks, progress, max_files_per_trigger=2).awaitTermination()

    with monkeypatch.context() as patched:
        # The third sink does not exist, so the batch fails after two are written.
        patched.setattr(stream, "SINKS", (*stream.SINKS[:2], "lost"))
        with pytest.raises(StreamingQueryException):
            run()
    assert 0 < stream.read_sink(spark, sinks).count() < raw.count()
    run()
    wanted = (jobs.flatten_consultations(raw), jobs.consultation_diagnoses(raw), jobs.closure_parse_failures(raw))
    for name, want in zip(stream.SINKS, wanted, strict=True):
        assert rows_of(stream.read_sink(spark, sinks, name)) == rows_of(want)
