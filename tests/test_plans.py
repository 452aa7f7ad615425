"""Plan checks: every batch report stays on the JVM (no Python UDF in any plan)."""

import contextlib
import inspect
import io
import os

import pytest

from tendara import reports

BATCH_REPORTS = sorted(name for name, fn in inspect.getmembers(reports, inspect.isfunction)
                       if fn.__module__ == reports.__name__ and not name.startswith(("stream_", "_")))


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_no_python_in_plan(spark, data_dir, name):
    df = getattr(reports, name)(spark, os.path.join(data_dir, "sf0.001"))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    plan = buf.getvalue()
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan, f"{name} runs Python: {marker}"
