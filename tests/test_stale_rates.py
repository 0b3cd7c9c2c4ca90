"""Months with an unchanged rate, compared with a plain loop over all rates."""

from collections import defaultdict

import pytest

from ledgerlake.plans import analytics
from tests.helpers import scale_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stale_rates(spark, scale):
    expected = set()
    for name in ("exchange_rates", "rate_feed"):
        values = defaultdict(set)
        for row in spark.read.parquet(f"{scale_dir(scale)}/{name}.parquet").collect():
            if row.exchange_rate is not None and row.currency_id not in (None, 1):
                values[row.currency_id, row.rate_month].add(row.exchange_rate)
        rates = {key: min(found) for key, found in values.items() if len(found) == 1}
        before = lambda month: month - 1 if month % 100 > 1 else month - 89
        for (currency, month), rate in rates.items():
            start = month
            while rates.get((currency, before(start))) == rate:
                start = before(start)
            if start != month:
                expected.add((name, currency, month, rate, start))
    rows = [tuple(row) for row in analytics.stale_rates(spark, scale_dir(scale)).collect()]
    assert len(rows) == len(expected) and set(rows) == expected and expected
