"""Shared fixtures for the Spark session and test inputs."""

import pytest

from crisper.operators import ordering, skew
from crisper.session import build_session
from tests.odd_rows import make_edge_case_tables
from tests.support import make_raw_folder


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Reduce startup overhead, which dominates the run time on small inputs.
        "spark.buffer.pageSize": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        # Use a zone with a large UTC offset and DST to expose time zone dependencies.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("crisper-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    """Return a small raw data directory in which every kind of data quality issue is common."""
    return make_raw_folder(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture
def as_if_large(monkeypatch, settings):
    """Force small inputs through the large-data code paths: many blocks and hot key splitting."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(ordering, "PROBED_KEYS_PER_BLOCK", 2)
    monkeypatch.setattr(skew, "PROBE_SHARE", 0.5)
    monkeypatch.setattr(skew, "PROBE_HITS_PER_TASK", 1)
    monkeypatch.setattr(skew, "MIN_PAIRS_PER_TASK", 1)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark session config until the test ends."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stop_once(monkeypatch):
    """Return a function that patches a method to raise once, after its next matching call completes."""

    def inject_failure(target, method_name, when=lambda *args: True):
        original = getattr(target, method_name)

        def call_then_fail(*args, **kwargs):
            result = original(*args, **kwargs)
            if when(*args):
                monkeypatch.setattr(target, method_name, original)
                raise InterruptedError("stopped by the test")
            return result

        monkeypatch.setattr(target, method_name, call_then_fail)

    return inject_failure
