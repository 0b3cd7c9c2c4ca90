"""Warehouse loads: dimension refresh and fact replacement by month."""

import pytest

from ledgerlake.operators import star
from ledgerlake.plans.load import batch_facts
from ledgerlake.sinks.lake import InvalidMonthError
from ledgerlake.tables import RawTables
from tests.helpers import normalized, scale_dir


def _rows(df):
    return normalized(tuple(r) for r in df.collect())


def test_stored_batch_facts_with_hot_contracts(spark, tmp_path):
    from ledgerlake.plans.load import stored_batch_facts
    from ledgerlake.plans.stage import DELIVERY_DAY
    from ledgerlake.sinks.lake import latest_batch_per_month

    raw = RawTables(spark, scale_dir("odd"))
    dimension = star.contract_dimension(raw.contracts, raw.special_contracts, raw.partners)
    lazy = latest_batch_per_month(batch_facts(raw.transactions, raw.accounts, raw.rates, dimension), "process_month", DELIVERY_DAY)
    stored = stored_batch_facts(raw.transactions, raw.accounts, raw.rates, dimension,
                                str(tmp_path / "scratch"), hot_key_rows=20)
    assert _rows(stored) == _rows(lazy)
