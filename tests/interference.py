"""Context managers for injecting commit failures and temporarily overriding Spark config."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tillmart.storage.table import TableVersion


@contextmanager
def stopped_at(spec, after_commit=False):
    """Inject a failure just before or after the table's first commit; assert the block raises."""
    original_commit = TableVersion.commit

    def failing_commit(version, *args, **kwargs):
        if version.table.spec.name != spec.name:
            return original_commit(version, *args, **kwargs)
        if after_commit:
            original_commit(version, *args, **kwargs)
        raise OSError("stopped by the test")

    with patch.object(TableVersion, "commit", failing_commit), pytest.raises(
        Exception, match="by the test"
    ):
        yield


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
