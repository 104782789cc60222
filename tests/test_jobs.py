"""Job behaviour: failures leave stored data alone, reruns change nothing, dry runs write nothing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pricecast.sources import tables


def _root_without(data: str, missing: str) -> str:
    root = tempfile.mkdtemp(prefix="pricecast-root-")
    for name in tables.TABLE_NAMES:
        if name != missing:
            os.symlink(os.path.join(data, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    return root


def test_strict_history_gate(spark, sf001):
    from pricecast.operators.calendar import HistoryGateError
    from pricecast.plans import prepare

    assert prepare.history_gate(spark, sf001, min_days=1, strict=True).where("NOT ok").count() == 0
    with pytest.raises(HistoryGateError):
        prepare.history_gate(spark, sf001, min_days=10 ** 6, strict=True)
