"""Every job with reference SQL returns exactly what DuckDB computes from the same tables."""

from __future__ import annotations

from collections import Counter

import pytest

from scanfleet.plans import oracles, stored
from tests.conftest import data_dir, duck_for, duck_rows, rows_of

SQL = oracles.reference_sql()
JOBS = {name: getattr(stored, name) for name in SQL}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    df = JOBS[name](spark, folder)
    cols, expected = duck_rows(duck_for(folder), SQL[name])
    assert df.columns == cols
    got = rows_of(df)
    assert Counter(got) == Counter(expected)
    if "position" in cols:
        i = cols.index("position")
        ordered = sorted(got, key=lambda r: r[i])
        assert [r[i] for r in ordered] == list(range(ordered[0][i], ordered[0][i] + len(ordered))) if got else True
        assert sorted(expected, key=lambda r: r[i]) == ordered
