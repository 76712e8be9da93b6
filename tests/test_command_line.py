"""The command line lists every ready-made query and rejects unknown ones."""

from __future__ import annotations

import pytest

from bucketwise.__main__ import available, main


def test_lists_queries(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert names == sorted(available())
    assert {"customer_revenue", "orders_bucketed_join_job", "load_order_lines", "stream_daily_revenue"} <= set(names)


def test_unknown_query_is_an_error():
    with pytest.raises(SystemExit):
        main(["run", "no_such_query", "/nowhere"])
